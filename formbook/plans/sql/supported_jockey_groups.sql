-- uses: jockey_bet_stats
SELECT * FROM jockey_bet_stats WHERE race_count >= 10
