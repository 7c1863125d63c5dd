-- Lists every order of the first one, two and three places.
-- uses: priced_runs
WITH horses AS (SELECT race_id, ketto_toroku_bango AS id, chance AS p FROM priced_runs),
places AS (
    SELECT race_id, id, 1 AS place, p FROM horses
    UNION ALL
    SELECT race_id, b.id, 2, a.p * b.p / (1 - a.p)
    FROM horses a JOIN horses b USING (race_id) WHERE a.id <> b.id
    UNION ALL
    SELECT race_id, c.id, 3, a.p * b.p / (1 - a.p) * c.p / (1 - a.p - b.p)
    FROM horses a JOIN horses b USING (race_id) JOIN horses c USING (race_id)
    WHERE a.id <> b.id AND a.id <> c.id AND b.id <> c.id
)
SELECT race_id, id AS ketto_toroku_bango, sum(p) FILTER (place = 1) AS win_chance,
    sum(p) FILTER (place <= 2) AS top2_chance, sum(p) AS top3_chance
FROM places
GROUP BY ALL
