"""Backtests that measure betting strategies' risk and compare their ROI with the target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions import returns
from formbook.functions.columns import all_not_null, alias_columns, zero_if_null
from formbook.functions.parsing import to_tenths
from formbook.functions.returns import TARGET_ROI, STAKE
from formbook.operators.crowding import route_by_skew
from formbook.operators.sequences import with_row_number
from formbook.schemas import COURSE, HORSE, JOCKEY, START_KEY
from formbook.storage.scratch import materialize

VALUE_THRESHOLDS = (0, 80, 90, 100, 110, 120)

_JOCKEY_MEETING_KEY = (JOCKEY, "race_date", COURSE)


def roi_rule_backtest(features: DataFrame) -> DataFrame:
    """Compute the yearly ROI of betting on every start selected by each feature-based rule.

    ``features`` is the feature table with finishes. The baseline rule ``all`` bets on every runner.
    """
    rules = {
        "all": F.lit(True),
        "sire": F.col("sire_roi") >= TARGET_ROI,
        "jockey": F.col("jockey_roi") >= TARGET_ROI,
        "horse": F.col("horse_roi") >= TARGET_ROI,
        "pace": F.col("pace_score") > 0,
    }
    matched_rules = F.array_compact(
        F.array(*(F.when(cond, rule) for rule, cond in rules.items()))
    )
    bets = features.filter(F.col("odds").isNotNull()).withColumn(
        "rule_name", F.explode(matched_rules)
    )
    return (
        bets.groupBy("rule_name", F.year("race_date").alias("race_year"))
        .agg(*alias_columns(returns.bet_totals()))
        .select(
            "rule_name",
            "race_year",
            F.col("race_count").alias("bet_count"),
            "win_count",
            returns.roi().alias("roi"),
            (returns.roi() >= TARGET_ROI).alias("meets_goal"),
        )
    )


def value_bet_backtest(
    candidates: DataFrame, thresholds: Sequence[int] = VALUE_THRESHOLDS
) -> DataFrame:
    """Compute ROI per year and threshold for runners whose expected return meets the threshold.

    ``candidates`` are held-out runners with ``race_date``, ``odds``, ``won`` and
    ``win_probability``.
    """
    exploded = candidates.withColumn("threshold", F.explode(F.lit(list(thresholds))))
    is_bet = returns.expected_return() >= F.col("threshold")
    win_tenths = F.col("won") * to_tenths("odds")
    totals = exploded.groupBy(F.year("race_date").alias("race_year"), "threshold").agg(
        F.count("*").alias("candidate_count"),
        returns.roi(F.sum(win_tenths), F.count("*")).alias("flat_roi"),
        F.count_if(is_bet).alias("bet_count"),
        F.count_if(is_bet & (F.col("won") == 1)).alias("win_count"),
        returns.roi(F.sum(F.when(is_bet, win_tenths)), F.count_if(is_bet)).alias("roi"),
    )
    return totals.withColumn("meets_goal", zero_if_null("roi") >= TARGET_ROI)


def jockey_bet_drawdown(starts: DataFrame) -> DataFrame:
    """Compute profit, maximum drawdown and longest losing streak per jockey for win bets of 100.

    Every ride is a bet. Bets are pre-aggregated per meeting (one day at one course), then combined
    in order. Skewed meetings are split into consecutive chunks, so no task processes many of one
    jockey's rides.
    """
    meetings = _summarize_meetings(
        _with_meeting_chunks(starts.filter(all_not_null("odds", JOCKEY)))
    )
    prior_window = (
        Window.partitionBy(JOCKEY)
        .orderBy("race_date", COURSE, "piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_balance = F.col("opening")
    bets_before = F.col("bets_before")
    cumulative = meetings.withColumns(
        {
            "opening": zero_if_null(F.sum("profit").over(prior_window)),
            "bets_before": zero_if_null(F.sum("bet_count").over(prior_window)),
        }
    ).withColumns(
        {
            "peak_before": F.greatest(
                F.max(opening_balance + F.col("high")).over(prior_window), F.lit(0)
            ),
            "win_before": zero_if_null(
                F.max(bets_before + F.col("last_win")).over(prior_window)
            ),
        }
    )
    cross_meeting_drawdown = F.col("peak_before") - (opening_balance + F.col("low"))
    cross_meeting_streak = bets_before - F.col("win_before") + F.col("opening_losses")
    return cumulative.groupBy(JOCKEY).agg(
        *(F.sum(name).alias(name) for name in ("bet_count", "win_count", "profit")),
        F.max(F.greatest("fall", cross_meeting_drawdown)).alias("max_drawdown"),
        F.max(F.greatest("losing_run", cross_meeting_streak)).alias(
            "longest_losing_run"
        ),
    )


def _with_meeting_chunks(bets: DataFrame) -> DataFrame:
    """Add ``piece``, which splits a jockey's rides at a skewed meeting into consecutive chunks."""

    def assign_chunks(skewed: DataFrame) -> DataFrame:
        numbered = with_row_number(skewed, "meeting", START_KEY, "piece")
        # The square root roughly balances chunk count and size, so neither window grows large.
        return numbered.withColumn("piece", F.sqrt("piece").cast("int"))

    meeting_hash = F.xxhash64(*_JOCKEY_MEETING_KEY).alias("meeting")
    rides = materialize(
        bets.select(*START_KEY, *_JOCKEY_MEETING_KEY, "finish", "odds", meeting_hash)
    )
    return route_by_skew(
        rides, "meeting", lambda df: df.withColumn("piece", F.lit(0)), assign_chunks
    )


def _summarize_meetings(bets: DataFrame) -> DataFrame:
    """Aggregate bets per jockey and meeting chunk, restarting balances and bet numbers in each."""
    chunk_key = (*_JOCKEY_MEETING_KEY, "piece")
    window = Window.partitionBy(*chunk_key).orderBy("race_id", HORSE)
    winning_bet = F.when(returns.won(), F.col("bet"))
    running_totals = (
        bets.withColumn("gain", returns.win_payout() - STAKE)
        .withColumns(
            {"balance": F.sum("gain").over(window), "bet": F.count("*").over(window)}
        )
        .withColumns(
            {
                "fall": F.max("balance").over(window) - F.col("balance"),
                "losing_run": F.col("bet")
                - zero_if_null(F.max(winning_bet).over(window)),
            }
        )
    )
    return running_totals.groupBy(*chunk_key).agg(
        F.count("*").alias("bet_count"),
        F.count(winning_bet).alias("win_count"),
        F.sum("gain").alias("profit"),
        F.max("balance").alias("high"),
        F.min("balance").alias("low"),
        F.max("fall").alias("fall"),
        F.max("losing_run").alias("losing_run"),
        F.coalesce(F.min(winning_bet) - 1, F.count("*")).alias("opening_losses"),
        F.max(winning_bet).alias("last_win"),
    )
