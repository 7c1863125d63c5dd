-- uses: starts_in_years
SELECT ketto_toroku_bango, bamei, course_name, track_type, distance_category,
    count(*) AS race_count,
    avg(paid) AS roi,
    count(*) FILTER (ranked) AS ranked_count,
    avg(popularity::BIGINT - finish) FILTER (ranked) AS avg_gap,
    avg(if(finish < popularity, 100, 0)) FILTER (ranked) AS beat_rate
FROM (SELECT *, finish >= 1 AND popularity >= 1 AS ranked FROM starts_in_years)
WHERE ketto_toroku_bango IS NOT NULL AND bamei IS NOT NULL
    AND course_name IS NOT NULL AND distance_category IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 3
