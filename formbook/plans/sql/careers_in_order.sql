-- uses: starts_in_years
SELECT ketto_toroku_bango, race_date, race_id, finish FROM starts_in_years
