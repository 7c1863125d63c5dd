-- uses: priced_runs
WITH ledger AS (
    SELECT kishu_code, won, paid, row_number() OVER bets AS bet,
        sum(paid - 100) OVER bets AS balance, count(*) FILTER (won) OVER bets AS wins
    FROM priced_runs
    WHERE kishu_code IS NOT NULL
    WINDOW bets AS (PARTITION BY kishu_code ORDER BY race_date, race_id, ketto_toroku_bango)
), tracked AS (
    SELECT *,
        greatest(max(balance) OVER (PARTITION BY kishu_code ORDER BY bet), 0) - balance AS fall,
        count(*) FILTER (NOT won) OVER (PARTITION BY kishu_code, wins) AS losing_run
    FROM ledger
)
SELECT kishu_code, count(*) AS bet_count, count(*) FILTER (won) AS win_count,
    sum(paid - 100)::BIGINT AS profit, max(fall)::BIGINT AS max_drawdown,
    max(losing_run) AS longest_losing_run
FROM tracked
GROUP BY ALL
