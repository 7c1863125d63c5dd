-- uses: typed_races
SELECT race_id, kaisai_nen, kaisai_tsukihi, race_date
FROM typed_races WHERE kaisai_nen BETWEEN '2010' AND '2023'
