-- uses: typed_results
WITH riding_days AS (
    SELECT kishu_code, race_date, kishumei_ryakusho,
        sum(count(*)) OVER (PARTITION BY kishu_code, race_date) AS rides
    FROM typed_results
    WHERE trim(kishu_code, '0 ') <> '' AND kishumei_ryakusho IS NOT NULL AND race_date IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (
        PARTITION BY kishu_code, race_date ORDER BY count(*) DESC, kishumei_ryakusho
    ) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY kishu_code ORDER BY race_date)
        - row_number() OVER (PARTITION BY kishu_code, kishumei_ryakusho ORDER BY race_date) AS island
    FROM riding_days
)
SELECT kishu_code, min(race_date) AS valid_from,
    lead(min(race_date)) OVER (PARTITION BY kishu_code ORDER BY min(race_date)) AS valid_to,
    kishumei_ryakusho, sum(rides)::BIGINT AS ride_count
FROM islands
GROUP BY kishu_code, kishumei_ryakusho, island
