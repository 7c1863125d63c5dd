-- uses: standing_starts, typed_races
SELECT *,
    CASE
        WHEN lead_horse_avg_rank < field_size / 2 THEN 'スロー'
        WHEN lead_horse_avg_rank >= field_size / 2 THEN 'ハイ'
        ELSE '不明'
    END AS pace_type
FROM (
    SELECT race_id, count(*) AS reported_count,
        (SELECT min(field_size) FROM typed_races r WHERE r.race_id = s.race_id) AS field_size,
        count(*) FILTER (corner1 <= 3) AS lead_horse_count,
        avg(finish) FILTER (corner1 <= 3) AS lead_horse_avg_rank
    FROM standing_starts s
    WHERE finish >= 1
    GROUP BY race_id
)
