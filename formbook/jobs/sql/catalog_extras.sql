-- The features that the catalog has beyond those of the feature table.
-- uses: runs, runs_with_last, payout_lines, horse_recent_form, horse_roi_before_race, expected_race_pace
WITH places AS (SELECT * FROM payout_lines WHERE bet_type = 'fukusho'),
settled AS (
    SELECT *,
        if(odds IS NOT NULL AND race_id IN (SELECT race_id FROM places), coalesce(amount, 0), NULL)
            AS placed
    FROM (
        SELECT *, finish - 1 + row_number() OVER (
            PARTITION BY race_id, finish ORDER BY horse_number NULLS LAST, ketto_toroku_bango
        ) AS slot
        FROM runs
    ) LEFT JOIN places USING (race_id, slot)
), earlier AS (
    SELECT r.race_id, r.ketto_toroku_bango,
        e.ketto_toroku_bango = r.ketto_toroku_bango AS same_horse,
        e.sire_id = r.sire_id AND e.track_type = r.track_type
            AND e.track_condition = r.track_condition AS same_ground,
        e.kishu_code = r.kishu_code AND e.course_name = r.course_name
            AND e.track_type = r.track_type AND e.distance_category = r.distance_category
            AS same_ride,
        e.sire_id = r.sire_id AND e.track_type = r.track_type
            AND e.distance_category = r.distance_category AS same_trip,
        e.broodmare_sire_id = r.broodmare_sire_id AND e.track_type = r.track_type AS same_dam_sire,
        e.chokyoshi_code = r.chokyoshi_code AND e.kishu_code = r.kishu_code AS same_team,
        e.course_name = r.course_name AND e.track_type = r.track_type AND e.distance = r.distance
            AND e.bracket = r.bracket AS same_draw,
        e.course_name = r.course_name AND e.popularity = r.popularity AS same_rank,
        e.kishu_code = r.kishu_code AS same_jockey,
        e.chokyoshi_code = r.chokyoshi_code AS same_trainer,
        r.race_date - e.race_date AS days_ago, e.race_id AS earlier_race, e.paid, e.placed,
        e.won::INT * 100 AS win, if(e.finish <= 3, 100, 0) AS top3, e.popularity - e.finish AS gap,
        (e.corner1 <= 3)::INT AS led
    FROM runs r LEFT JOIN settled e ON e.race_date < r.race_date
), records AS (
    SELECT race_id, ketto_toroku_bango,
        if(count(paid) FILTER (same_horse) >= 3, avg(paid) FILTER (same_horse), NULL) AS career_roi,
        if(count(win) FILTER (same_horse) >= 3, avg(win) FILTER (same_horse), NULL)
            AS career_win_rate,
        if(count(top3) FILTER (same_horse) >= 3, avg(top3) FILTER (same_horse), NULL)
            AS career_top3_rate,
        if(count(placed) FILTER (same_horse) >= 3, avg(placed) FILTER (same_horse), NULL)
            AS career_place_roi,
        avg(gap) FILTER (same_horse) AS career_popularity_gap,
        if(count(win) FILTER (same_ground) >= 20, avg(win) FILTER (same_ground), NULL)
            AS sire_win_rate,
        if(count(win) FILTER (same_ride) >= 10, avg(win) FILTER (same_ride), NULL)
            AS jockey_win_rate,
        if(count(paid) FILTER (same_trip) >= 20, avg(paid) FILTER (same_trip), NULL)
            AS sire_distance_roi,
        if(count(win) FILTER (same_trip) >= 20, avg(win) FILTER (same_trip), NULL)
            AS sire_distance_win_rate,
        if(count(paid) FILTER (same_dam_sire) >= 20, avg(paid) FILTER (same_dam_sire), NULL)
            AS broodmare_sire_roi,
        if(count(win) FILTER (same_dam_sire) >= 20, avg(win) FILTER (same_dam_sire), NULL)
            AS broodmare_sire_win_rate,
        if(count(paid) FILTER (same_team) >= 10, avg(paid) FILTER (same_team), NULL)
            AS partnership_roi,
        if(count(win) FILTER (same_team) >= 10, avg(win) FILTER (same_team), NULL)
            AS partnership_win_rate,
        if(count(paid) FILTER (same_draw) >= 20, avg(paid) FILTER (same_draw), NULL) AS draw_roi,
        if(count(win) FILTER (same_draw) >= 20, avg(win) FILTER (same_draw), NULL) AS draw_win_rate,
        if(count(paid) FILTER (same_rank) >= 20, avg(paid) FILTER (same_rank), NULL)
            AS betting_rank_roi,
        if(count(win) FILTER (same_rank) >= 20, avg(win) FILTER (same_rank), NULL)
            AS betting_rank_win_rate,
        if(count(paid) FILTER (same_jockey) >= 10, avg(paid) FILTER (same_jockey), NULL)
            AS jockey_overall_roi,
        if(count(win) FILTER (same_jockey) >= 10, avg(win) FILTER (same_jockey), NULL)
            AS jockey_overall_win_rate,
        if(count(paid) FILTER (same_trainer) >= 10, avg(paid) FILTER (same_trainer), NULL)
            AS trainer_roi,
        if(count(win) FILTER (same_trainer) >= 10, avg(win) FILTER (same_trainer), NULL)
            AS trainer_win_rate,
        if(count(placed) FILTER (same_jockey) >= 10, avg(placed) FILTER (same_jockey), NULL)
            AS jockey_overall_place_roi,
        avg(paid) FILTER (same_jockey AND days_ago <= 30) AS jockey_overall_roi_30,
        avg(paid) FILTER (same_jockey AND days_ago <= 365) AS jockey_overall_roi_365,
        if(count(placed) FILTER (same_trainer) >= 10, avg(placed) FILTER (same_trainer), NULL)
            AS trainer_place_roi,
        avg(paid) FILTER (same_trainer AND days_ago <= 30) AS trainer_roi_30,
        avg(paid) FILTER (same_trainer AND days_ago <= 365) AS trainer_roi_365,
        list_avg((list(led ORDER BY earlier_race DESC) FILTER (same_horse AND led IS NOT NULL))[:5])
            AS front_run_share
    FROM earlier
    GROUP BY 1, 2
)
SELECT records.*, career_wins, distance_change, weight_change, jockey_changed, repeater_level,
    prev.odds AS last_odds,
    prev.popularity - prev.finish AS last_popularity_gap,
    track_type <> prev.track_type AS surface_changed,
    front_share AS field_front_share,
    front_run_share >= 0.5 AND front_count = 1 AS lone_front_runner,
    (1 / odds) / sum(1 / odds) OVER (PARTITION BY race_id) AS market_chance
FROM records
JOIN runs_with_last USING (race_id, ketto_toroku_bango)
JOIN horse_recent_form USING (race_id, ketto_toroku_bango)
JOIN horse_roi_before_race USING (race_id, ketto_toroku_bango)
JOIN expected_race_pace USING (race_id)
