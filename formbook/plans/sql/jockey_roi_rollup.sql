-- uses: starts_in_years
SELECT detail_level,
    if(detail_level >= 1, kishu_code, 'ALL') AS kishu_code,
    if(detail_level >= 2, course_name, 'ALL') AS course_name,
    if(detail_level >= 3, track_type, 'ALL') AS track_type,
    if(detail_level >= 4, distance_category, 'ALL') AS distance_category,
    count(*) AS race_count, count(*) FILTER (finish = 1) AS win_count, avg(paid) AS roi
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS detail_level FROM starts_in_years) s
WHERE s.kishu_code IS NOT NULL AND s.course_name IS NOT NULL AND s.distance_category IS NOT NULL
GROUP BY ALL
