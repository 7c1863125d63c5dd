-- uses: starts_in_years
SELECT race_id, ketto_toroku_bango, finish, popularity, if(finish = 1, 1, 0) AS win,
    if(finish <= 3, 1, 0) AS top3, if(finish < popularity, 1, 0) AS over_popularity
FROM starts_in_years
