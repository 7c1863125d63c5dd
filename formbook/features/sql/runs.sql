-- Clean starts with their sires, closing rank, and what a win bet of 100 paid.
-- uses: clean_starts, parents
SELECT c.*, p.sire_id, p.broodmare_sire_id,
    year(race_date)::INT AS race_year,
    coalesce(finish = 1, false) AS won,
    if(finish = 1, coalesce(round(odds * 100), 0), 0)::BIGINT AS paid,
    if(closing_seconds IS NULL, NULL, rank() OVER (PARTITION BY race_id ORDER BY closing_seconds))::INT
        AS closing_rank
FROM clean_starts c LEFT JOIN parents p USING (ketto_toroku_bango)
