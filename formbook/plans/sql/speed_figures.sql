-- uses: runs
WITH measured AS (
    SELECT *,
        median(race_seconds) FILTER (won) OVER (PARTITION BY keibajo_code, track_type, distance)
            AS standard_seconds
    FROM runs
    WHERE race_seconds IS NOT NULL AND distance IS NOT NULL
)
SELECT race_id, ketto_toroku_bango, race_seconds, standard_seconds,
    median(race_seconds / standard_seconds) FILTER (won)
        OVER (PARTITION BY race_date, keibajo_code, track_type) AS day_variant,
    100 * standard_seconds * day_variant / race_seconds AS speed_figure
FROM measured
