-- uses: starts_in_years
SELECT race_id, ketto_toroku_bango, corner4, finish, field_size, up_rate FROM starts_in_years
