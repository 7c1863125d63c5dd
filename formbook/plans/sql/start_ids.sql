-- uses: typed_results
SELECT race_id, ketto_toroku_bango, race_id || '_' || ketto_toroku_bango AS horse_race_id
FROM typed_results WHERE kaisai_nen BETWEEN '2010' AND '2023'
