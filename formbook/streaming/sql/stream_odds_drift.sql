-- uses: typed_updates, readable_ticks
SELECT update_id, m.race_id, ketto_toroku_bango, finish, if(m.odds > 0, m.odds, NULL) AS final_odds,
    count(tick_id) AS tick_count,
    first(t.odds ORDER BY quoted_at, tick_id) AS first_odds,
    last(t.odds ORDER BY quoted_at, tick_id) AS last_odds,
    final_odds / first_odds AS drift
FROM typed_updates m
LEFT JOIN readable_ticks t ON t.race_key = m.race_key AND t.umaban = m.umaban
    AND quoted_at BETWEEN issued_at - INTERVAL 2 HOURS AND issued_at
WHERE change_kind <> 'D' AND finish >= 1
GROUP BY 1, 2, 3, 4, 5
