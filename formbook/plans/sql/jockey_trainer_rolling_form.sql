-- uses: runs
WITH credited AS (
    SELECT 'jockey' AS person_role, kishu_code AS person_code, race_date, won, paid FROM runs
    UNION ALL
    SELECT 'trainer', chokyoshi_code, race_date, won, paid FROM runs
)
SELECT DISTINCT person_role, person_code, race_date,
    count(*) OVER a_month AS starts_30,
    count(*) FILTER (won) OVER a_month AS wins_30,
    avg(paid) OVER a_month AS roi_30,
    count(*) OVER a_year AS starts_365,
    count(*) FILTER (won) OVER a_year AS wins_365,
    avg(paid) OVER a_year AS roi_365
FROM credited
WHERE person_code IS NOT NULL
WINDOW a_month AS (
    PARTITION BY person_role, person_code ORDER BY race_date
    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
), a_year AS (
    PARTITION BY person_role, person_code ORDER BY race_date
    RANGE BETWEEN INTERVAL 365 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
