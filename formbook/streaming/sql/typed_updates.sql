-- Each change message once, with its numbers.
SELECT DISTINCT update_id, issued_at, change_kind, kaisai_nen, ketto_toroku_bango, umaban, kishu_code,
    kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS race_id,
    [kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango] AS race_key,
    try_cast(regexp_extract(kakutei_chakujun, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS finish,
    try_cast(regexp_extract(tansho_odds, '^ *([+-]?[0-9]+) *$', 1) AS INT) / 10 AS odds,
    try_cast(regexp_extract(tansho_ninkijun, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS popularity,
    try_cast(regexp_extract(corner_01_tsuka_juni, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS corner1
FROM result_updates
