-- uses: typed_races
SELECT race_id, track_code, babajotai_code_shiba, babajotai_code_dirt, going AS baba_jotai
FROM typed_races WHERE kaisai_nen BETWEEN '2010' AND '2023'
