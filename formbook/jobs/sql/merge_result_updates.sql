SELECT * FROM results
ANTI JOIN result_updates
    USING (kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango)
UNION ALL BY NAME
SELECT * EXCLUDE (update_id, issued_at, received_at, change_kind, remarks)
FROM result_updates
QUALIFY change_kind <> 'D' AND row_number() OVER (
    PARTITION BY kaisai_nen, kaisai_tsukihi, keibajo_code, race_bango, ketto_toroku_bango
    ORDER BY issued_at DESC, update_id DESC
) = 1
