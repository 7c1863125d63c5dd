-- uses: priced_runs
SELECT odds_band, min(odds) AS min_odds, max(odds) AS max_odds,
    count(*) AS race_count, count(*) FILTER (won) AS win_count,
    sum(chance) AS expected_wins, avg(paid) AS roi
FROM (
    SELECT *, (1 + 20 * (rank() OVER (ORDER BY odds) - 1) // count(*) OVER ())::INT AS odds_band
    FROM priced_runs
)
GROUP BY ALL
