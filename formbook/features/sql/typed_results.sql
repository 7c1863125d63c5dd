-- Every results row with its ID, date and numbers.
SELECT *,
    kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS race_id,
    CASE WHEN (kaisai_nen || '-' || kaisai_tsukihi) ~ '[0-9]{4}-[0-9]{4}' AND kaisai_nen <> '0000'
        THEN try_strptime(kaisai_nen || kaisai_tsukihi, '%Y%m%d')::DATE
    END AS race_date,
    try_cast(regexp_extract(wakuban, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS bracket,
    try_cast(regexp_extract(umaban, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS horse_number,
    try_cast(regexp_extract(barei, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS age,
    try_cast(regexp_extract(bataiju, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS body_weight,
    try_cast(regexp_extract(kakutei_chakujun, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS finish,
    try_cast(regexp_extract(soha_time, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS clock,
    try_cast(regexp_extract(kohan_3f, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS closing_tenths,
    try_cast(regexp_extract(tansho_odds, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS tenths,
    try_cast(regexp_extract(tansho_ninkijun, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS popularity,
    try_cast(regexp_extract(corner_01_tsuka_juni, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS corner1,
    try_cast(regexp_extract(corner_04_tsuka_juni, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS corner4
FROM results
