-- uses: runs, payout_lines
WITH winners AS (
    SELECT race_id, count(*) FILTER (won) AS n, max(round(odds * 100)) FILTER (won) AS implied
    FROM runs GROUP BY race_id
), payments AS (
    SELECT race_id, max(amount) FILTER (slot = 1) AS paid_amount
    FROM payout_lines WHERE bet_type = 'tansho' GROUP BY race_id
)
SELECT race_id, coalesce(n, 0) AS winner_count,
    if(n = 1, implied, NULL)::BIGINT AS expected_amount, paid_amount,
    CASE
        WHEN paid_amount IS NULL THEN 'no_payout'
        WHEN winner_count = 0 THEN 'no_winner'
        WHEN winner_count > 1 THEN 'dead_heat'
        WHEN expected_amount IS NULL THEN 'no_odds'
        WHEN expected_amount = paid_amount THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM winners FULL JOIN payments USING (race_id)
