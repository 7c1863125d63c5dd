SELECT race_id, split_part(name, '_', 2) AS bet_type, split_part(name, '_', 3)::INT AS slot,
    min(amount)::BIGINT AS amount
FROM (
    SELECT kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS race_id, name,
        try_cast(regexp_extract(value, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS amount
    FROM (UNPIVOT payouts ON COLUMNS('haraimodoshi_.*'))
)
WHERE race_id IS NOT NULL AND amount > 0
GROUP BY ALL
