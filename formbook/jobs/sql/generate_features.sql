-- uses: sire_track_roi, jockey_course_odds, horse_course_roi, pace_disadvantage, pace_pattern_scores, closing_time_rank, wet_track_aptitude
SELECT 'sire_track_roi' AS feature_table, count(*) AS row_count,
    sum(race_count)::BIGINT AS start_count, sum(win_count)::BIGINT AS win_count,
    sum(win_odds_sum) AS win_odds_sum
FROM sire_track_roi
UNION ALL
SELECT 'jockey_course_odds', count(*), sum(ride_count)::BIGINT, sum(win_count)::BIGINT,
    sum(win_odds_sum)
FROM jockey_course_odds
UNION ALL
SELECT 'horse_course_roi', count(*), sum(race_count)::BIGINT, sum(win_count)::BIGINT,
    sum(win_odds_sum)
FROM horse_course_roi
UNION ALL
SELECT 'pace_pattern_scores', count(*), sum(race_count)::BIGINT, sum(win_count)::BIGINT,
    sum(win_odds_sum)
FROM pace_pattern_scores
UNION ALL SELECT 'pace_disadvantage', count(*), NULL, NULL, NULL FROM pace_disadvantage
UNION ALL SELECT 'closing_time_rank', count(*), NULL, NULL, NULL FROM closing_time_rank
UNION ALL SELECT 'wet_track_aptitude', count(*), NULL, NULL, NULL FROM wet_track_aptitude
