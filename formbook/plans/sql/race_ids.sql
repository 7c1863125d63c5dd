-- uses: typed_races
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, race_id
FROM typed_races WHERE kaisai_nen BETWEEN '2010' AND '2023'
