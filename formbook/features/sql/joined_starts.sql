-- Results joined to their races, all years, repeats multiplying.
-- uses: typed_races, typed_results
SELECT s.*, r.course_name, r.track_type, r.going, r.track_condition, r.distance_category,
    r.distance, r.field_size,
    s.tenths / 10 AS odds,
    if(s.finish = 1, coalesce(s.tenths, 0), 0)::BIGINT * 10 AS paid,
    (s.corner4::BIGINT - s.finish) / nullif(r.field_size, 0) AS up_rate
FROM typed_results s
JOIN typed_races r USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
