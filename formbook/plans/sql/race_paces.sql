-- uses: race_pace_profile
SELECT race_id, lead_horse_avg_rank, field_size, pace_type FROM race_pace_profile
