-- uses: starts_in_years
SELECT *,
    CASE
        WHEN lead_horse_avg_rank < field_size / 2 THEN 'スロー'
        WHEN lead_horse_avg_rank >= field_size / 2 THEN 'ハイ'
        ELSE '不明'
    END AS pace_type
FROM (
    SELECT race_id, min(race_date) AS race_date, min(field_size) AS field_size,
        count(*) FILTER (running_style = '先行') AS lead_horse_count,
        avg(finish) FILTER (running_style = '先行') AS lead_horse_avg_rank,
        count(*) FILTER (running_style = '差し') AS closing_horse_count,
        avg(finish) FILTER (running_style = '差し') AS closing_horse_avg_rank
    FROM starts_in_years
    GROUP BY race_id
)
