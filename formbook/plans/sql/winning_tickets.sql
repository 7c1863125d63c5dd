-- uses: clean_starts, payout_lines
WITH holders AS (
    SELECT *, finish - 1 + row_number() OVER (
        PARTITION BY race_id, finish ORDER BY horse_number NULLS LAST, ketto_toroku_bango
    ) AS place
    FROM clean_starts
),
paid AS (
    SELECT *, unnest(CASE
        WHEN bet_type IN ('tansho', 'fukusho') THEN [slot]
        WHEN bet_type = 'wide' THEN [[1, 2], [1, 3], [2, 3], [1, 4], [2, 4], [1, 5], [2, 5]][slot]
        WHEN slot > 1 THEN [NULL]
        WHEN bet_type LIKE 'sanren%' THEN [1, 2, 3]
        ELSE [1, 2]
    END) AS place
    FROM payout_lines
),
numbers AS (
    SELECT race_id, bet_type, slot, amount, place,
        if(count(*) = 1, min(if(bet_type = 'wakuren', bracket, horse_number)), NULL) AS number
    FROM paid LEFT JOIN holders USING (race_id, place)
    GROUP BY 1, 2, 3, 4, 5
)
SELECT race_id, bet_type, slot, amount,
    CASE WHEN count(place) = 0 THEN 'extra_slot' WHEN count(number) < count(*) THEN 'incomplete'
        ELSE 'named' END AS status,
    if(count(number) = count(*), string_agg(
        number, '-' ORDER BY if(bet_type IN ('umatan', 'sanrentan'), place, number)
    ), NULL) AS selection
FROM numbers
GROUP BY 1, 2, 3, 4
