-- uses: runs, payout_lines
WITH clear_races AS (
    SELECT race_id, race_year,
        list(coalesce(finish, 0) ORDER BY popularity) FILTER (popularity <= 3) AS came
    FROM runs
    GROUP BY 1, 2
    HAVING list(popularity ORDER BY popularity) FILTER (popularity <= 3) = [1, 2, 3]
        AND list(finish ORDER BY finish) FILTER (finish <= 3) = [1, 2, 3]
), tickets AS (
    SELECT race_year, bet_type, amount,
        CASE bet_type
            WHEN 'umaren' THEN list_sort(came[:2]) = [1, 2]
            WHEN 'umatan' THEN came[:2] = [1, 2]
            WHEN 'sanrenfuku' THEN list_sort(came) = [1, 2, 3]
            WHEN 'sanrentan' THEN came = [1, 2, 3]
        END AS hit
    FROM clear_races JOIN payout_lines USING (race_id)
    WHERE slot = 1 AND bet_type IN ('umaren', 'umatan', 'sanrenfuku', 'sanrentan')
)
SELECT race_year, bet_type, count(*) AS bet_count, count(*) FILTER (hit) AS hit_count,
    sum(if(hit, amount, 0))::BIGINT AS returned, returned / bet_count AS roi
FROM tickets
GROUP BY 1, 2
