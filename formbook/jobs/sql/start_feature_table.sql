-- uses: runs_with_last, sire_roi_before_race, jockey_roi_before_race, horse_roi_before_race, pace_score_before_race, horse_recent_form
SELECT race_id, ketto_toroku_bango, race_date, track_type, track_condition, distance, field_size,
    odds,
    sire.prior_roi AS sire_roi,
    jockey.prior_roi AS jockey_roi,
    jockey.prior_avg_win_odds AS jockey_avg_win_odds,
    horse.prior_roi AS horse_roi,
    horse.prior_aptitude AS wet_aptitude,
    prev_pattern, prior_score AS pace_score, prev.closing_rank AS last_closing_rank,
    career_starts, days_since_last, last_finish, avg_finish_5
FROM runs_with_last
JOIN sire_roi_before_race sire USING (race_id, ketto_toroku_bango)
JOIN jockey_roi_before_race jockey USING (race_id, ketto_toroku_bango)
JOIN horse_roi_before_race horse USING (race_id, ketto_toroku_bango)
JOIN pace_score_before_race USING (race_id, ketto_toroku_bango)
JOIN horse_recent_form USING (race_id, ketto_toroku_bango)
