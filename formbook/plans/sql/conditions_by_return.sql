-- uses: starts_in_years
SELECT course_name, track_type, distance_category, count(*) AS race_count, avg(paid) AS roi
FROM starts_in_years
WHERE course_name IS NOT NULL AND distance_category IS NOT NULL
GROUP BY ALL
