-- uses: pace_rows
SELECT race_id, ketto_toroku_bango, running_style, pace_type, pace_advantage FROM pace_rows
