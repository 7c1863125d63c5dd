-- Each tick with odds above 0, once.
SELECT DISTINCT tick_id, quoted_at, received_at, umaban,
    kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS race_id,
    [kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango] AS race_key,
    try_cast(regexp_extract(tansho_odds, '^ *([+-]?[0-9]+) *$', 1) AS INT) / 10 AS odds
FROM odds_ticks
WHERE odds > 0
