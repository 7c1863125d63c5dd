-- uses: pace_rows
SELECT race_id, ketto_toroku_bango, prev_pace_advantage, prev_performance, prev_pattern
FROM pace_rows
