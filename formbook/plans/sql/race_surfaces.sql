-- uses: typed_races
SELECT race_id, track_code, track_type
FROM typed_races WHERE kaisai_nen BETWEEN '2010' AND '2023'
