-- uses: pace_rows
SELECT ketto_toroku_bango, bamei, race_id, race_date, running_style, pace_type, pace_advantage,
    prev_pace_advantage, prev_performance, prev_pattern, finish, odds, popularity
FROM pace_rows
WHERE prev_pace_advantage IS NOT NULL
