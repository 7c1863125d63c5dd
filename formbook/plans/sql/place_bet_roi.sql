-- uses: runs, payout_lines
WITH places AS (SELECT * FROM payout_lines WHERE bet_type = 'fukusho'),
slotted AS (
    SELECT *, finish - 1 + row_number() OVER (
        PARTITION BY race_id, finish ORDER BY horse_number NULLS LAST, ketto_toroku_bango
    ) AS slot
    FROM runs SEMI JOIN places USING (race_id)
)
SELECT kishu_code, track_type, count(*) AS bet_count, count(amount) AS hit_count,
    coalesce(sum(amount), 0)::BIGINT AS returned, returned / bet_count AS roi
FROM slotted LEFT JOIN places USING (race_id, slot)
WHERE odds IS NOT NULL AND kishu_code IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 10
