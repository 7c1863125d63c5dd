-- The measures of every jockey group, however small.
-- uses: starts_in_years
SELECT kishu_code, kishumei_ryakusho, course_name, track_type, distance_category,
    count(*) AS race_count,
    count(*) FILTER (finish = 1) AS win_count,
    sum(paid) / 100 AS win_odds_sum,
    avg(popularity) AS avg_popularity,
    100 * count(*) FILTER (finish = 1) / count(*) AS win_rate,
    avg(paid) AS roi,
    coalesce(avg(paid / 100) FILTER (finish = 1), 0) AS avg_win_odds
FROM starts_in_years
WHERE kishu_code IS NOT NULL AND kishumei_ryakusho IS NOT NULL
    AND course_name IS NOT NULL AND distance_category IS NOT NULL
GROUP BY ALL
