-- uses: starts_in_years
SELECT DISTINCT ketto_toroku_bango FROM starts_in_years WHERE ketto_toroku_bango IS NOT NULL
