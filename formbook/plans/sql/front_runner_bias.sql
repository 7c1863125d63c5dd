-- uses: styled_runs
SELECT course_name, track_type, distance_category, front_runners,
    count(*) AS race_count, count(*) FILTER (won) AS win_count, avg(paid) AS roi
FROM (
    SELECT *, least(count(*) OVER (PARTITION BY race_id), 4)::INT AS front_runners
    FROM styled_runs
    WHERE leads AND odds IS NOT NULL
)
WHERE course_name IS NOT NULL AND distance_category IS NOT NULL
GROUP BY ALL
