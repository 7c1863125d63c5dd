-- uses: runs
SELECT r.race_id, r.ketto_toroku_bango, r.kishu_code,
    count(e.race_id) AS prior_count,
    count(*) FILTER (e.won) AS prior_wins,
    if(prior_count >= 10, sum(e.paid) / prior_count, NULL) AS prior_roi,
    if(prior_count >= 10, sum(e.paid) / 100 / greatest(prior_wins, 1), NULL) AS prior_avg_win_odds
FROM runs r
LEFT JOIN runs e ON e.kishu_code = r.kishu_code AND e.course_name = r.course_name
    AND e.track_type = r.track_type AND e.distance_category = r.distance_category
    AND e.race_date < r.race_date
GROUP BY 1, 2, 3
