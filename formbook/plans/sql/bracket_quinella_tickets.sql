-- Adds up every ordered pair of runners.
-- uses: clean_starts, winning_tickets
WITH horses AS (
    SELECT race_id, ketto_toroku_bango AS id, bracket,
        1 / odds / sum(1 / odds) OVER (PARTITION BY race_id) AS p
    FROM clean_starts WHERE odds IS NOT NULL
),
tickets AS (
    SELECT race_id, least(a.bracket, b.bracket) AS low_bracket,
        greatest(a.bracket, b.bracket) AS high_bracket, sum(a.p * b.p / (1 - a.p)) AS probability
    FROM horses a JOIN horses b USING (race_id)
    WHERE a.id <> b.id AND a.bracket IS NOT NULL AND b.bracket IS NOT NULL
    GROUP BY ALL
),
pools AS (
    SELECT race_id, amount, selection, count(*) OVER (PARTITION BY race_id) AS slots
    FROM winning_tickets WHERE bet_type = 'wakuren' QUALIFY slot = 1
)
SELECT tickets.*, 100 / probability AS fair_amount,
    CASE WHEN amount IS NULL THEN 'no_payout' WHEN slots > 1 OR selection IS NULL THEN 'unsettled'
        WHEN selection = low_bracket || '-' || high_bracket THEN 'hit' ELSE 'miss' END AS status,
    CASE status WHEN 'hit' THEN amount WHEN 'miss' THEN 0 END AS returned
FROM tickets LEFT JOIN pools USING (race_id)
