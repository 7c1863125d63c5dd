-- uses: runs
WITH pairs AS (
    SELECT a.race_id, a.race_date, a.ketto_toroku_bango, b.ketto_toroku_bango AS rival,
        b.finish - a.finish AS margin
    FROM runs a JOIN runs b ON a.race_id = b.race_id AND a.ketto_toroku_bango <> b.ketto_toroku_bango
), meetings AS (
    SELECT today.race_id, today.ketto_toroku_bango, today.rival, earlier.margin
    FROM pairs today JOIN pairs earlier USING (ketto_toroku_bango, rival)
    WHERE earlier.race_date < today.race_date AND earlier.margin IS NOT NULL
)
SELECT race_id, ketto_toroku_bango,
    count(DISTINCT rival) AS rivals_met,
    count(*) FILTER (margin > 0) AS ahead_count,
    count(*) FILTER (margin < 0) AS behind_count,
    count(*) FILTER (margin = 0) AS level_count
FROM runs LEFT JOIN meetings USING (race_id, ketto_toroku_bango)
GROUP BY ALL
