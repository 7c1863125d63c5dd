-- uses: typed_races
SELECT race_id, distance, distance_category
FROM typed_races WHERE kaisai_nen BETWEEN '2010' AND '2023'
