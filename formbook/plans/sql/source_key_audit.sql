-- uses: typed_races, typed_results
WITH records AS (
    SELECT 'races' AS table_name, race_id AS id, to_json(r) AS version, NULL AS race, NULL AS horse
    FROM typed_races r
    UNION ALL
    SELECT 'results', race_id || '_' || ketto_toroku_bango, to_json(r), race_id, ketto_toroku_bango
    FROM typed_results r
    UNION ALL
    SELECT 'pedigree', ketto_toroku_bango, to_json(p), NULL, NULL FROM pedigree p
    UNION ALL
    SELECT 'payouts', kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS id, to_json(p), id, NULL
    FROM payouts p
)
SELECT table_name, coalesce(id, '(null)') AS record_key,
    count(*) AS row_count, count(DISTINCT version) AS version_count,
    bool_or(id IS NOT NULL AND race IS NOT NULL
        AND NOT EXISTS (FROM typed_races WHERE race_id = race)) AS no_race,
    bool_or(id IS NOT NULL AND horse IS NOT NULL
        AND NOT EXISTS (FROM pedigree WHERE ketto_toroku_bango = horse)) AS no_pedigree
FROM records
GROUP BY 1, 2
HAVING record_key = '(null)' OR row_count > 1 OR no_race OR no_pedigree
