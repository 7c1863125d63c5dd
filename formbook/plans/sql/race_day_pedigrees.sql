-- uses: extract_pedigree
WITH listed AS (
    SELECT ketto_toroku_bango FROM results
    WHERE kaisai_nen = '2023' AND kaisai_tsukihi = '0101' AND ketto_toroku_bango IS NOT NULL
)
SELECT * FROM extract_pedigree
WHERE ketto_toroku_bango IN (FROM listed) OR NOT EXISTS (FROM listed)
