-- uses: runs_with_last
SELECT least((race_date - prev.race_date) // 30, 6)::INT AS rest_months,
    CASE
        WHEN body_weight - prev.body_weight >= 10 THEN 'up'
        WHEN body_weight - prev.body_weight <= -10 THEN 'down'
        WHEN body_weight IS NULL OR prev.body_weight IS NULL THEN 'unknown'
        ELSE 'steady'
    END AS weight_trend,
    count(*) AS race_count, count(*) FILTER (won) AS win_count, avg(paid) AS roi
FROM runs_with_last
WHERE prev.race_id IS NOT NULL
GROUP BY ALL
