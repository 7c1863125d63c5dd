-- uses: starts_in_years, extract_pedigree
SELECT race_id || '_' || s.ketto_toroku_bango AS horse_race_id, race_id, race_date,
    s.ketto_toroku_bango, kishu_code, sire_id, sire_name, course_name, track_type, track_condition,
    distance_category, field_size, finish, odds, popularity, up_rate,
    if(finish = 1, 1, 0) AS win,
    if(finish <= 3, 1, 0) AS top3,
    if(finish < popularity, 1, 0) AS over_popularity
FROM starts_in_years s LEFT JOIN extract_pedigree USING (ketto_toroku_bango)
