-- uses: standing_starts
SELECT kaisai_nen, kishu_code, count(*) AS ride_count, count(*) FILTER (finish = 1) AS win_count,
    sum(if(finish = 1, odds, 0)) AS win_odds_sum, win_odds_sum / ride_count * 100 AS roi
FROM standing_starts
WHERE trim(kishu_code, '0 ') <> '' AND odds > 0
GROUP BY 1, 2
