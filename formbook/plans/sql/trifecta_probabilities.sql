-- uses: priced_runs
WITH horses AS (SELECT race_id, ketto_toroku_bango AS id, chance AS p FROM priced_runs),
tickets AS (
    SELECT race_id, a.id AS first_horse, b.id AS second_horse, c.id AS third_horse,
        a.p * b.p / (1 - a.p) * c.p / (1 - a.p - b.p) AS probability
    FROM horses a JOIN horses b USING (race_id) JOIN horses c USING (race_id)
    WHERE a.id <> b.id AND a.id <> c.id AND b.id <> c.id
)
SELECT race_id,
    row_number() OVER (
        PARTITION BY race_id ORDER BY probability DESC, first_horse, second_horse, third_horse
    )::INT AS ticket_rank,
    first_horse, second_horse, third_horse, probability, 100 / probability AS fair_amount
FROM tickets
QUALIFY ticket_rank <= 10
