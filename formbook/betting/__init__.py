"""Market-implied probabilities, settlement against actual payouts, backtests and staking."""
