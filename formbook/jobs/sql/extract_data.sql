WITH stored_rows AS (
    SELECT 'races' AS table_name, * FROM races
    UNION ALL BY NAME SELECT 'results' AS table_name, * FROM results
    UNION ALL BY NAME SELECT 'payouts' AS table_name, * FROM payouts
)
SELECT table_name, kaisai_nen, count(*) AS row_count,
    count(DISTINCT kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango) AS key_count
FROM stored_rows
WHERE kaisai_nen BETWEEN '2010' AND '2023'
GROUP BY ALL
UNION ALL
SELECT 'pedigree', 'ALL', count(*), count(DISTINCT ketto_toroku_bango)
FROM pedigree
HAVING count(*) > 0
