-- uses: runs
WITH seasons AS (
    SELECT race_year, track_type, sire_id, count(DISTINCT ketto_toroku_bango) AS horse_count,
        count(*) AS race_count, count(*) FILTER (won) AS win_count, avg(paid) AS roi,
        rank() OVER (PARTITION BY race_year, track_type ORDER BY win_count DESC)::INT AS sire_rank
    FROM runs
    WHERE sire_id IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT s.race_year, s.track_type, s.sire_id, s.sire_rank, p.sire_rank AS previous_rank,
    s.horse_count, s.race_count, s.win_count, s.roi
FROM seasons s
LEFT JOIN seasons p
    ON p.race_year = s.race_year - 1 AND p.track_type = s.track_type AND p.sire_id = s.sire_id
WHERE s.win_count > 0 AND s.sire_rank <= 10
