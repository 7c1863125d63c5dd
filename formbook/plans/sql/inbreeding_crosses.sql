-- uses: parents
WITH RECURSIVE links AS (
    SELECT ketto_toroku_bango AS child, 'sire' AS side, sire_id AS parent FROM parents
    UNION ALL
    SELECT ketto_toroku_bango, 'dam', dam_id FROM parents
), tree (ketto_toroku_bango, side, ancestor_id, generation) AS (
    SELECT child, side, parent, 1 FROM links
    UNION ALL
    SELECT ketto_toroku_bango, tree.side, parent, generation + 1
    FROM tree JOIN links ON child = ancestor_id
    WHERE generation < 5
)
SELECT ketto_toroku_bango, ancestor_id,
    min(generation) FILTER (side = 'sire') AS sire_generation,
    min(generation) FILTER (side = 'dam') AS dam_generation,
    count(*) FILTER (side = 'sire') AS sire_paths,
    count(*) FILTER (side = 'dam') AS dam_paths
FROM tree
WHERE ancestor_id IS NOT NULL
GROUP BY 1, 2
HAVING sire_paths > 0 AND dam_paths > 0
