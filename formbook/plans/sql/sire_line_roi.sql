-- uses: runs, parents
WITH RECURSIVE lines (horse, ancestor_id, passed) AS (
    SELECT ketto_toroku_bango, ketto_toroku_bango, [ketto_toroku_bango] FROM parents
    UNION ALL
    SELECT horse, sire_id, list_append(passed, sire_id)
    FROM lines JOIN parents ON ketto_toroku_bango = ancestor_id
    WHERE NOT list_contains(passed, sire_id)
)
SELECT ancestor_id,
    count(DISTINCT horse) AS descendant_count,
    max(len(passed) - 1)::INT AS generations,
    count(race_id) AS race_count, count(*) FILTER (won) AS win_count, avg(paid) AS roi
FROM lines LEFT JOIN runs ON ketto_toroku_bango = horse
WHERE ancestor_id <> horse
GROUP BY ALL
