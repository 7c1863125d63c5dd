-- Runs with the horse's latest run on an earlier day as the struct prev.
-- uses: runs
SELECT r.*, (
    SELECT e FROM runs e
    WHERE e.ketto_toroku_bango = r.ketto_toroku_bango AND e.race_date < r.race_date
    ORDER BY e.race_date DESC, e.race_id DESC LIMIT 1
) AS prev
FROM runs r
