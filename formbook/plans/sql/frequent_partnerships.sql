SELECT chokyoshi_code, kishu_code,
    (sum(count(*)) OVER (PARTITION BY chokyoshi_code))::BIGINT AS trainer_starts,
    count(*) AS estimated_rides
FROM results
WHERE trim(chokyoshi_code, '0 ') <> '' AND trim(kishu_code, '0 ') <> ''
GROUP BY 1, 2
QUALIFY 20 * estimated_rides >= trainer_starts
