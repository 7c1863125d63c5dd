-- uses: runs, runs_with_last
WITH styled AS (
    SELECT *,
        avg(finish) FILTER (corner1 <= 3) OVER (PARTITION BY race_id) AS lead_finish,
        CASE
            WHEN corner1 <= 3 THEN '先行'
            WHEN corner1 > 3 AND (corner4 - finish) / field_size > 0.2 THEN '差し'
        END AS running_style
    FROM runs
), judged AS (
    SELECT race_id, ketto_toroku_bango,
        CASE
            WHEN lead_finish < field_size / 2 THEN 'スロー'
            WHEN lead_finish >= field_size / 2 THEN 'ハイ'
            ELSE '不明'
        END AS pace_type,
        CASE
            WHEN running_style || pace_type IN ('先行スロー', '差しハイ') THEN '有利'
            WHEN running_style || pace_type IN ('先行ハイ', '差しスロー') THEN '不利'
            ELSE '中立'
        END AS prev_pace_advantage
    FROM styled
), patterned AS (
    SELECT r.*,
        CASE
            WHEN r.prev.finish <= 3 THEN '好走'
            WHEN r.prev.finish <= 5 THEN '凡走'
            WHEN r.prev.finish > 5 THEN '大敗'
            ELSE '不明'
        END AS prev_performance,
        CASE
            WHEN prev_pace_advantage = '不利' AND prev_performance <> '不明'
                OR prev_pace_advantage = '有利' AND prev_performance IN ('好走', '大敗')
            THEN '展開' || prev_pace_advantage || '→' || prev_performance
            ELSE '中立'
        END AS prev_pattern
    FROM runs_with_last r
    LEFT JOIN judged j ON j.race_id = r.prev.race_id AND j.ketto_toroku_bango = r.ketto_toroku_bango
)
-- The score is brought over one denominator, so that its sign is exact.
SELECT race_id, ketto_toroku_bango, prev_pattern,
    count(*) OVER earlier AS prior_count,
    sum(paid + if(finish < popularity, 200, 0) - 200) OVER earlier / (20 * count(*) OVER earlier)
        AS prior_score
FROM patterned
WINDOW earlier AS (
    PARTITION BY prev_pattern ORDER BY race_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
)
