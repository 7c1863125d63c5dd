-- uses: typed_races
SELECT race_id, going AS baba_jotai, track_condition
FROM typed_races WHERE kaisai_nen BETWEEN '2010' AND '2023'
