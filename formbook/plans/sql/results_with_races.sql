-- uses: extract_races
SELECT * FROM results JOIN extract_races USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango)
