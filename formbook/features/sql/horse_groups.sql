-- The measures of every horse group, however small.
-- uses: starts_in_years
SELECT ketto_toroku_bango, bamei, course_name, track_type, distance_category,
    count(*) AS race_count,
    count(*) FILTER (finish = 1) AS win_count,
    sum(paid) / 100 AS win_odds_sum,
    avg(popularity) AS avg_popularity,
    100 * count(*) FILTER (finish = 1) / count(*) AS win_rate,
    avg(paid) AS roi,
    coalesce(avg(paid / 100) FILTER (finish = 1), 0) AS avg_win_odds,
    CASE
        WHEN win_rate <= 10 THEN 'WEAK_REPEATER'
        WHEN win_rate <= 15 THEN 'AVERAGE_REPEATER'
        WHEN win_rate <= 25 THEN 'GOOD_REPEATER'
        ELSE 'STRONG_REPEATER'
    END AS repeater_level
FROM starts_in_years
WHERE ketto_toroku_bango IS NOT NULL AND bamei IS NOT NULL
    AND course_name IS NOT NULL AND distance_category IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
