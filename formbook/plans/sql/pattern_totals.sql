-- uses: pace_pattern_scores
SELECT prev_pattern, race_count, win_count, win_odds_sum, avg_popularity, top3_count,
    over_popularity_count
FROM pace_pattern_scores
