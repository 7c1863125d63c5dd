-- uses: pace_pattern_scores
SELECT prev_pattern, win_rate, top3_rate, over_popularity_rate, roi, score FROM pace_pattern_scores
