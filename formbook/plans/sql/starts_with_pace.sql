-- uses: pace_rows
SELECT race_id, ketto_toroku_bango, pace_type FROM pace_rows
