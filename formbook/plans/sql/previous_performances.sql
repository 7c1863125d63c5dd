-- uses: pace_rows
SELECT race_id, ketto_toroku_bango, prev_finish_pos, prev_performance FROM pace_rows
