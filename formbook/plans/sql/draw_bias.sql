-- uses: priced_runs
SELECT course_name, track_type, distance, bracket,
    count(*) AS race_count, count(*) FILTER (won) AS win_count,
    sum(1 / runners) AS expected_wins, win_count / expected_wins AS impact, avg(paid) AS roi
FROM priced_runs
WHERE course_name IS NOT NULL AND distance IS NOT NULL AND bracket IS NOT NULL
GROUP BY 1, 2, 3, 4
