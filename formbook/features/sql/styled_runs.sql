-- Runs with whether the horse was a habitual front-runner going into them.
-- uses: runs
SELECT * FROM runs JOIN (
    SELECT r.race_id, r.ketto_toroku_bango,
        list_avg(list((e.corner1 <= 3)::INT ORDER BY e.race_date DESC, e.race_id DESC)[:5]) >= 0.5
            AS leads
    FROM runs r
    LEFT JOIN runs e ON e.ketto_toroku_bango = r.ketto_toroku_bango AND e.race_date < r.race_date
        AND e.corner1 IS NOT NULL
    GROUP BY 1, 2
) USING (race_id, ketto_toroku_bango)
