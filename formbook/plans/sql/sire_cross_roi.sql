-- uses: runs
SELECT sire_id, broodmare_sire_id, track_type, count(DISTINCT ketto_toroku_bango) AS horse_count,
    count(*) AS race_count, count(*) FILTER (won) AS win_count, avg(paid) AS roi,
    min(overall) AS sire_roi
FROM (SELECT *, avg(paid) OVER (PARTITION BY sire_id, track_type) AS overall FROM runs)
WHERE sire_id IS NOT NULL AND broodmare_sire_id IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20
