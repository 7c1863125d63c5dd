-- uses: race_starts
SELECT race_id, ketto_toroku_bango, sire_id, sire_name FROM race_starts
