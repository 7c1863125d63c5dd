-- The latest message of each start that it doesn't delete.
-- uses: typed_updates
SELECT *, count(*) OVER (PARTITION BY race_id, ketto_toroku_bango) AS version_count
FROM typed_updates
QUALIFY change_kind <> 'D' AND row_number() OVER (
    PARTITION BY race_id, ketto_toroku_bango ORDER BY issued_at DESC, update_id DESC
) = 1
