-- uses: standing_starts
SELECT race_id, ketto_toroku_bango, update_id, issued_at, kishu_code, finish, odds, popularity,
    version_count
FROM standing_starts
