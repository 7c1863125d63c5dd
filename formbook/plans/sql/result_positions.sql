-- uses: typed_results
SELECT race_id, ketto_toroku_bango, kakutei_chakujun, finish, popularity, corner1, corner4
FROM typed_results WHERE kaisai_nen BETWEEN '2010' AND '2023'
