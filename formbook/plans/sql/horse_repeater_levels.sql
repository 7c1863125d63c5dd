-- uses: horse_groups
SELECT ketto_toroku_bango, bamei, course_name, track_type, distance_category, race_count, win_rate,
    repeater_level
FROM horse_groups
