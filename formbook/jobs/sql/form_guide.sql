-- uses: clean_starts, start_feature_table, extract_pedigree
WITH runners AS (
    SELECT race_id, ketto_toroku_bango, race_date,
        (row_number() OVER (
            PARTITION BY race_id ORDER BY horse_number NULLS LAST, ketto_toroku_bango
        ))::INT AS card_position
    FROM clean_starts
),
names AS (
    SELECT ketto_toroku_bango, min(nullif(bamei, '')) AS bamei,
        min(nullif(sire_name, '')) AS sire_name
    FROM extract_pedigree
    GROUP BY ALL
),
winners AS (
    SELECT race_id, ketto_toroku_bango AS past_winner, race_seconds AS winning_seconds
    FROM clean_starts
    WHERE finish = 1
    QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY ketto_toroku_bango) = 1
),
past_runs AS (
    SELECT runners.race_id, ketto_toroku_bango,
        (row_number() OVER (
            PARTITION BY runners.race_id, ketto_toroku_bango
            ORDER BY past.race_date DESC, past.race_id DESC
        ))::INT AS run_number,
        past.race_id AS past_race_id, finish AS past_finish, past_winner,
        round((race_seconds - winning_seconds) * 10)::INT AS past_tenths_behind
    FROM runners
    JOIN clean_starts past USING (ketto_toroku_bango)
    LEFT JOIN winners ON winners.race_id = past.race_id
    WHERE past.race_date < runners.race_date AND finish IS NOT NULL
    QUALIFY run_number <= 5
)
SELECT race_id, ketto_toroku_bango, card_position, bamei, sire_name, sire_roi, prev_pattern,
    coalesce(run_number, 0) AS run_number, past_race_id, past_finish, past_winner,
    past_tenths_behind
FROM runners
JOIN start_feature_table USING (race_id, ketto_toroku_bango)
LEFT JOIN names USING (ketto_toroku_bango)
LEFT JOIN past_runs USING (race_id, ketto_toroku_bango)
