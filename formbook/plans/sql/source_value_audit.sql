WITH cells AS (
    SELECT 'races' AS table_name, column_name, value
    FROM races UNPIVOT INCLUDE NULLS (value FOR column_name IN (kyori, shusso_tosu))
    UNION ALL
    SELECT 'results', column_name, value
    FROM results UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        kakutei_chakujun, tansho_odds, tansho_ninkijun, corner_01_tsuka_juni, corner_04_tsuka_juni,
        kohan_3f
    ))
)
SELECT table_name, column_name, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_count,
    count(*) FILTER (trim(value, ' ') = '') AS blank_count,
    count(*) FILTER (n = 0) AS zero_count,
    count(*) FILTER (n <> 0) AS number_count,
    row_count - null_count - blank_count - zero_count - number_count AS unreadable_count,
    min(nullif(n, 0)) AS min_number, max(nullif(n, 0)) AS max_number
FROM (SELECT *, try_cast(regexp_extract(value, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS n FROM cells)
GROUP BY 1, 2
