-- uses: starts_in_years
SELECT race_id, ketto_toroku_bango, corner1, up_rate, running_style FROM starts_in_years
