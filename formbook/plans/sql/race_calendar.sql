-- uses: races_in_years
SELECT kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango FROM races_in_years
