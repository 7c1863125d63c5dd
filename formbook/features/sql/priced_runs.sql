-- Runs that have odds, with the chance that the market gives them.
-- uses: runs
SELECT *,
    (1 / odds) / sum(1 / odds) OVER (PARTITION BY race_id) AS chance,
    count(*) OVER (PARTITION BY race_id) AS runners
FROM runs
WHERE odds IS NOT NULL
