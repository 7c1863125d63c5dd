-- uses: runs_with_last
SELECT prev.closing_rank AS prev_closing_rank,
    CASE
        WHEN prev.finish <= 3 THEN '好走'
        WHEN prev.finish <= 5 THEN '凡走'
        WHEN prev.finish > 5 THEN '大敗'
        ELSE '不明'
    END AS prev_performance,
    count(*) AS race_count, count(*) FILTER (won) AS win_count,
    count(*) FILTER (finish <= 3) AS top3_count, avg(paid) AS roi
FROM runs_with_last
WHERE prev.closing_seconds IS NOT NULL
GROUP BY ALL
