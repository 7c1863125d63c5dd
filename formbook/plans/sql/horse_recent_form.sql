-- uses: runs, runs_with_last
WITH careers AS (
    SELECT r.race_id, r.ketto_toroku_bango,
        count(e.race_id) AS career_starts,
        count(*) FILTER (e.won) AS career_wins,
        list_avg(list(e.finish ORDER BY e.race_date DESC, e.race_id DESC)[:5]) AS avg_finish_5
    FROM runs r
    LEFT JOIN runs e ON e.ketto_toroku_bango = r.ketto_toroku_bango AND e.race_date < r.race_date
    GROUP BY 1, 2
)
SELECT race_id, ketto_toroku_bango, career_starts, career_wins,
    (race_date - prev.race_date)::INT AS days_since_last,
    prev.finish AS last_finish,
    distance - prev.distance AS distance_change,
    body_weight - prev.body_weight AS weight_change,
    kishu_code <> prev.kishu_code AS jockey_changed,
    avg_finish_5
FROM runs_with_last JOIN careers USING (race_id, ketto_toroku_bango)
