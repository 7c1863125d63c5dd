-- uses: starts_in_years, extract_pedigree
SELECT broodmare_sire_id, broodmare_sire_name, track_type, track_condition,
    count(*) AS race_count,
    count(*) FILTER (finish = 1) AS win_count,
    sum(paid) / 100 AS win_odds_sum,
    avg(popularity) AS avg_popularity,
    100 * count(*) FILTER (finish = 1) / count(*) AS win_rate,
    avg(paid) AS roi,
    coalesce(avg(paid / 100) FILTER (finish = 1), 0) AS avg_win_odds
FROM starts_in_years JOIN extract_pedigree USING (ketto_toroku_bango)
WHERE broodmare_sire_id IS NOT NULL AND broodmare_sire_name IS NOT NULL
    AND track_condition IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 20
