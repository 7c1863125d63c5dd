-- uses: runs
SELECT race_id, min(field_size) AS field_size, count(*) AS start_count,
    count(finish) AS finisher_count, count(*) FILTER (won) AS winner_count,
    coalesce(min(field_size) BETWEEN finisher_count AND start_count, false) AS size_ok,
    coalesce(bool_and(finish = place), false) AS places_ok,
    bool_and(NOT EXISTS (
        FROM runs o WHERE o.race_id = r.race_id AND o.odds < r.odds AND o.popularity > r.popularity
    )) AS popularity_ok,
    count(kishu_code) = count(DISTINCT kishu_code) AS jockeys_ok
FROM (SELECT *, rank() OVER (PARTITION BY race_id ORDER BY finish) AS place FROM runs) r
GROUP BY race_id
