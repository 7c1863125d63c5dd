-- uses: priced_runs, sire_roi_before_race, jockey_roi_before_race, horse_roi_before_race, pace_score_before_race
WITH picks AS (
    SELECT 'all' AS rule_name, race_id, ketto_toroku_bango FROM priced_runs
    UNION ALL
    SELECT 'sire', race_id, ketto_toroku_bango FROM sire_roi_before_race WHERE prior_roi >= 110
    UNION ALL
    SELECT 'jockey', race_id, ketto_toroku_bango FROM jockey_roi_before_race WHERE prior_roi >= 110
    UNION ALL
    SELECT 'horse', race_id, ketto_toroku_bango FROM horse_roi_before_race WHERE prior_roi >= 110
    UNION ALL
    SELECT 'pace', race_id, ketto_toroku_bango FROM pace_score_before_race WHERE prior_score > 0
)
SELECT rule_name, race_year, count(*) AS bet_count, count(*) FILTER (won) AS win_count,
    avg(paid) AS roi, sum(paid) >= 110 * count(*) AS meets_goal
FROM picks JOIN priced_runs USING (race_id, ketto_toroku_bango)
GROUP BY ALL
