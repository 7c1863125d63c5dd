"""Market analysis and backtest queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from formbook.betting import backtests, market, settlement
from formbook.dataset import RacingData


def odds_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare odds-implied probabilities with actual win rates, from favourites to longshots."""
    return market.odds_calibration(RacingData(spark, data_dir).clean_starts)


def market_place_chances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each runner's top-two and top-three finish probabilities from the win odds."""
    return market.market_place_chances(RacingData(spark, data_dir).clean_starts)


def trifecta_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each race's ten most likely trifecta tickets with their break-even payouts."""
    return market.trifecta_probabilities(RacingData(spark, data_dir).clean_starts)


def place_bet_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each jockey's ROI on place bets, settled with actual payouts."""
    data = RacingData(spark, data_dir)
    return settlement.place_bet_roi(data.clean_starts, data.payouts)


def favourites_combination_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly ROI of quinella, exacta, trio and trifecta tickets on the favourites."""
    data = RacingData(spark, data_dir)
    return settlement.favourites_combination_roi(data.clean_starts, data.payouts)


def winning_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the winning horse or bracket numbers for each payout slot."""
    data = RacingData(spark, data_dir)
    return settlement.get_winning_tickets(data.clean_starts, data.payouts)


def bracket_quinella_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every bracket quinella ticket from the win odds and settle it with actual payouts."""
    data = RacingData(spark, data_dir)
    return settlement.bracket_quinella_tickets(data.clean_starts, data.payouts)


def roi_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest, by year, whether betting on each feature's historical ROI meets the target."""
    return backtests.roi_rule_backtest(RacingData(spark, data_dir).labelled_features)


def jockey_bet_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum drawdown and longest losing streak from backing all of a jockey's rides."""
    return backtests.jockey_bet_drawdown(RacingData(spark, data_dir).clean_starts)
