-- Every start with the pace of its race and of the horse's preceding row.
-- uses: starts_in_years, race_pace_profile
WITH judged AS (
    SELECT s.*, p.pace_type,
        CASE
            WHEN running_style || pace_type IN ('先行スロー', '差しハイ') THEN '有利'
            WHEN running_style || pace_type IN ('先行ハイ', '差しスロー') THEN '不利'
            ELSE '中立'
        END AS pace_advantage
    FROM starts_in_years s JOIN race_pace_profile p USING (race_id)
), linked AS (
    SELECT *,
        lag(pace_advantage) OVER career AS prev_pace_advantage,
        lag(finish) OVER career AS prev_finish_pos
    FROM judged
    WHERE ketto_toroku_bango IS NOT NULL
    WINDOW career AS (
        PARTITION BY ketto_toroku_bango
        ORDER BY race_date, race_id, finish, running_style, bamei, odds, popularity
    )
    UNION ALL BY NAME
    SELECT * FROM judged WHERE ketto_toroku_bango IS NULL
)
SELECT *,
    CASE
        WHEN prev_finish_pos <= 3 THEN '好走'
        WHEN prev_finish_pos <= 5 THEN '凡走'
        WHEN prev_finish_pos > 5 THEN '大敗'
        ELSE '不明'
    END AS prev_performance,
    CASE
        WHEN prev_pace_advantage = '不利' AND prev_performance <> '不明'
            OR prev_pace_advantage = '有利' AND prev_performance IN ('好走', '大敗')
        THEN '展開' || prev_pace_advantage || '→' || prev_performance
        ELSE '中立'
    END AS prev_pattern
FROM linked
