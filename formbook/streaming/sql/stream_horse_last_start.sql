-- uses: typed_results
SELECT ketto_toroku_bango, race_id AS last_race_id, race_date AS last_race_date,
    finish AS last_finish,
    CASE
        WHEN finish <= 3 THEN '好走'
        WHEN finish <= 5 THEN '凡走'
        WHEN finish > 5 THEN '大敗'
        ELSE '不明'
    END AS last_performance,
    lead(race_id) OVER backwards AS earlier_race_id, lead(finish) OVER backwards AS earlier_finish
FROM (
    SELECT ketto_toroku_bango, race_id, race_date, min(finish) AS finish
    FROM typed_results
    WHERE trim(ketto_toroku_bango, '0 ') <> '' AND race_id IS NOT NULL AND race_date IS NOT NULL
        AND finish >= 1
    GROUP BY ALL
)
WINDOW backwards AS (PARTITION BY ketto_toroku_bango ORDER BY race_date DESC, race_id DESC)
QUALIFY row_number() OVER backwards = 1
