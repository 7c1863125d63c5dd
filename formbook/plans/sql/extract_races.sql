-- uses: typed_races
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, kyori, track_code, tenko_code,
    going AS baba_jotai, shusso_tosu, grade_code, juryo_shubetsu_code
FROM typed_races
WHERE kaisai_nen BETWEEN '2010' AND '2023'
