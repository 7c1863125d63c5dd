-- uses: typed_results
SELECT race_id, ketto_toroku_bango, tansho_odds, tenths / 10 AS odds
FROM typed_results WHERE kaisai_nen BETWEEN '2010' AND '2023'
