-- uses: priced_runs
WITH angles AS (
    SELECT sire_id, kishu_code, course_name, track_type, track_condition, distance_category,
        count(*) FILTER (race_year <= 2021) AS past_count,
        sum(paid) FILTER (race_year <= 2021) / past_count AS past_roi,
        count(*) FILTER (race_year > 2021) AS later_count,
        avg(paid) FILTER (race_year > 2021) AS later_roi,
        [sire_id, kishu_code, course_name, track_type, track_condition, distance_category] AS fixed,
        6 - bit_count(grouping(
            sire_id, kishu_code, course_name, track_type, track_condition, distance_category
        )) AS used
    FROM priced_runs
    GROUP BY CUBE (sire_id, kishu_code, course_name, track_type, track_condition, distance_category)
)
SELECT array_to_string([coalesce(v, '') FOR v IN fixed], '|') AS angle_id, * EXCLUDE (fixed, used)
FROM angles
WHERE used BETWEEN 1 AND 3 AND list_count(fixed) = used AND past_count >= 20 AND past_roi >= 110
