-- uses: joined_starts
SELECT race_id, ketto_toroku_bango,
    min(race_date) AS race_date,
    min(keibajo_code) AS keibajo_code,
    min(course_name) AS course_name,
    min(track_type) AS track_type,
    min(nullif(track_condition, '未設定')) AS track_condition,
    min(distance) FILTER (distance > 0) AS distance,
    min(distance_category) AS distance_category,
    min(field_size) FILTER (field_size > 0) AS field_size,
    min(kishu_code) FILTER (trim(kishu_code, '0 ') <> '') AS kishu_code,
    min(chokyoshi_code) FILTER (trim(chokyoshi_code, '0 ') <> '') AS chokyoshi_code,
    min(bracket) FILTER (bracket > 0) AS bracket,
    min(horse_number) FILTER (horse_number > 0) AS horse_number,
    min(age) FILTER (age > 0) AS age,
    min(body_weight) FILTER (body_weight > 0) AS body_weight,
    min(odds) FILTER (odds > 0) AS odds,
    min(popularity) FILTER (popularity > 0) AS popularity,
    min(finish) FILTER (finish > 0) AS finish,
    min(corner1) FILTER (corner1 > 0) AS corner1,
    min(corner4) FILTER (corner4 > 0) AS corner4,
    min(60 * (clock // 1000) + (clock % 1000) / 10) FILTER (clock > 0) AS race_seconds,
    min(closing_tenths / 10) FILTER (closing_tenths > 0) AS closing_seconds
FROM joined_starts
WHERE race_date IS NOT NULL AND length(keibajo_code) = 2 AND trim(ketto_toroku_bango, '0 ') <> ''
GROUP BY 1, 2
