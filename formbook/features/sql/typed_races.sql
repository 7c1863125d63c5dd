-- Every races row with its ID, date, labels and numbers.
SELECT *,
    CASE going
        WHEN '1' THEN '良' WHEN '2' THEN '稍重' WHEN '3' THEN '重' WHEN '4' THEN '不良'
        WHEN '0' THEN '未設定'
    END AS track_condition,
    CASE
        WHEN distance BETWEEN 1 AND 1400 THEN '短距離'
        WHEN distance BETWEEN 1401 AND 2000 THEN '中距離'
        WHEN distance BETWEEN 2001 AND 10000 THEN '長距離'
    END AS distance_category
FROM (
    SELECT *,
        kaisai_nen || kaisai_tsukihi || keibajo_code || race_bango AS race_id,
        CASE WHEN (kaisai_nen || '-' || kaisai_tsukihi) ~ '[0-9]{4}-[0-9]{4}' AND kaisai_nen <> '0000'
            THEN try_strptime(kaisai_nen || kaisai_tsukihi, '%Y%m%d')::DATE
        END AS race_date,
        CASE keibajo_code
            WHEN '01' THEN '札幌' WHEN '02' THEN '函館' WHEN '03' THEN '福島' WHEN '04' THEN '新潟'
            WHEN '05' THEN '東京' WHEN '06' THEN '中山' WHEN '07' THEN '中京' WHEN '08' THEN '京都'
            WHEN '09' THEN '阪神' WHEN '10' THEN '小倉'
        END AS course_name,
        CASE left(track_code, 1) WHEN '1' THEN '芝' WHEN '2' THEN 'ダート' ELSE 'その他' END AS track_type,
        if(track_code LIKE '1%', babajotai_code_shiba, babajotai_code_dirt) AS going,
        try_cast(regexp_extract(kyori, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS distance,
        try_cast(regexp_extract(shusso_tosu, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS field_size
    FROM races
)
