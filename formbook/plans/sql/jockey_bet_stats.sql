-- uses: jockey_groups
SELECT * EXCLUDE (win_rate, roi, avg_win_odds) FROM jockey_groups
