-- uses: readable_ticks
SELECT race_id, umaban, to_timestamp(floor(epoch(quoted_at) / 300) * 300) AS window_start,
    first(odds ORDER BY quoted_at, tick_id) AS open_odds,
    last(odds ORDER BY quoted_at, tick_id) AS close_odds,
    min(odds) AS low_odds, max(odds) AS high_odds, count(*) AS tick_count
FROM readable_ticks
WHERE received_at <= quoted_at + INTERVAL 10 MINUTES
GROUP BY ALL
