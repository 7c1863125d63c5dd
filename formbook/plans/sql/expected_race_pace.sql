-- uses: styled_runs
SELECT race_id, count(*) AS start_count, count(leads) AS known_count,
    count(*) FILTER (leads) AS front_count,
    front_count / nullif(known_count, 0) AS front_share,
    if(front_count = 1, min(ketto_toroku_bango) FILTER (leads), NULL) AS lone_front_runner
FROM styled_runs
GROUP BY race_id
