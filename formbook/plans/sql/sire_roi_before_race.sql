-- uses: runs
SELECT r.race_id, r.ketto_toroku_bango, r.sire_id,
    count(e.race_id) AS prior_count,
    count(*) FILTER (e.won) AS prior_wins,
    if(prior_count >= 20, sum(e.paid) / prior_count, NULL) AS prior_roi
FROM runs r
LEFT JOIN runs e ON e.sire_id = r.sire_id AND e.track_type = r.track_type
    AND e.track_condition = r.track_condition AND e.race_date < r.race_date
GROUP BY 1, 2, 3
