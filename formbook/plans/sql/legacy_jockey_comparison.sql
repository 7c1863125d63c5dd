-- uses: starts_in_years, jockey_course_odds
SELECT kishu_code, kishumei_ryakusho, course_name, track_type, distance_category, ride_count,
    win_count,
    total AS win_odds_sum,
    total / ride_count * 100 AS roi,
    if(win_count = 0, 0, total / win_count) AS avg_win_odds,
    g.roi AS group_roi
FROM (SELECT *, (SELECT sum(paid) / 100 FROM starts_in_years) AS total FROM jockey_course_odds) g
