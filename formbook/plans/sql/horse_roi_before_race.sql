-- uses: runs
WITH earlier AS (
    SELECT r.race_id, r.ketto_toroku_bango, e.paid, e.won, e.track_condition,
        if(e.finish <= 3, 100, 0) AS placed,
        e.course_name = r.course_name AND e.track_type = r.track_type
            AND e.distance_category = r.distance_category AS alike
    FROM runs r
    LEFT JOIN runs e ON e.ketto_toroku_bango = r.ketto_toroku_bango AND e.race_date < r.race_date
)
SELECT race_id, ketto_toroku_bango,
    count(*) FILTER (alike) AS prior_count,
    if(prior_count >= 3, sum(paid) FILTER (alike) / prior_count, NULL) AS prior_roi,
    CASE
        WHEN prior_count < 3 THEN NULL
        WHEN 100 * count(*) FILTER (alike AND won) <= 10 * prior_count THEN 'WEAK_REPEATER'
        WHEN 100 * count(*) FILTER (alike AND won) <= 15 * prior_count THEN 'AVERAGE_REPEATER'
        WHEN 100 * count(*) FILTER (alike AND won) <= 25 * prior_count THEN 'GOOD_REPEATER'
        ELSE 'STRONG_REPEATER'
    END AS repeater_level,
    avg(placed) FILTER (track_condition IN ('稍重', '重', '不良'))
        - avg(placed) FILTER (track_condition = '良') AS prior_aptitude
FROM earlier
GROUP BY 1, 2
