"""Staking strategy that selects tickets and sizes stakes from model probabilities.

A bet type is enabled only if its value tickets were profitable in walk-forward validation over the
last training years, each scored by a model trained on earlier years. The same validation selects
its threshold. Later tickets that meet the threshold get a fractional Kelly stake.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import zero_if_null
from formbook.functions.labels import ALL
from formbook.functions.returns import TARGET_ROI, STAKE, percent
from formbook.operators.groups import (
    build_lookup_table,
    with_group_aggregates,
    with_small_group_aggregates,
)
from formbook.storage.scratch import materialize

DECISIONS = ("bet", "no_value", "no_payout", "incomplete_field")


@dataclass(frozen=True)
class StakingRules:
    """Threshold selection and stake sizing parameters.

    Attributes:
        bankroll: Fixed amount that stakes are sized against, so no race depends on an earlier one.
        thresholds: Candidate minimum expected returns per 100 staked, evaluated per bet type.
        trial_years: Number of most recent training years used to validate the thresholds.
        min_hits: Minimum number of winning tickets in those years for a threshold to qualify.
        kelly_fraction: Fraction of the full Kelly stake to bet, to allow for model error.
        max_race_share: Maximum fraction of the bankroll staked on one race.
    """

    bankroll: int = 1_000_000
    thresholds: Sequence[int] = (TARGET_ROI, 120, 140, 170, 200)
    trial_years: int = 3
    min_hits: int = 5
    kelly_fraction: float = 0.25
    max_race_share: float = 0.02


def filter_complete_fields(runners: DataFrame) -> DataFrame:
    """Keep runners in races where the number of runners with odds equals the official field size.

    Probabilities are normalized per race, so missing runners would create false value bets.
    """
    with_counts = with_small_group_aggregates(runners, "race_id", priced=F.count("*"))
    return with_counts.filter(F.col("priced") == F.col("field_size")).drop("priced")


def evaluate_thresholds(tickets: DataFrame, rules: StakingRules) -> DataFrame:
    """Compute each threshold's ROI at 100 per validation ticket, and flag the best as ``chosen``.

    A threshold qualifies if it has enough hits, meets the ROI target and still breaks even after
    subtracting one standard error (``cautious_roi``). For each bet type, the qualifying threshold
    with the highest ``cautious_roi`` is chosen; a type may have none.
    """
    exploded = tickets.withColumn("threshold", F.explode(F.lit(list(rules.thresholds))))
    bets = exploded.filter(F.col("chance") * F.col("payout") >= F.col("threshold"))
    trials = bets.groupBy("bet_type", "threshold").agg(
        F.count("*").alias("bet_count"),
        F.count_if(F.col("paid") > 0).alias("hit_count"),
        F.avg("paid").alias("roi"),
        (F.avg("paid") - F.stddev_pop("paid") / F.sqrt(F.count("*"))).alias(
            "cautious_roi"
        ),
    )
    meets_target = (F.col("roi") >= TARGET_ROI) & (F.col("cautious_roi") >= STAKE)
    qualifies = meets_target & (F.col("hit_count") >= rules.min_hits)
    window = Window.partitionBy("bet_type").orderBy(
        ~qualifies, F.desc("cautious_roi"), "threshold"
    )
    return trials.withColumn("chosen", qualifies & (F.row_number().over(window) == 1))


def with_stakes(
    tickets: DataFrame, trials: DataFrame, rules: StakingRules
) -> DataFrame:
    """Add each priced ticket's ``expected_return`` and its ``stake``, a multiple of 100 or 0."""
    # Safe to broadcast: there is at most one chosen threshold per bet type.
    chosen_thresholds = F.broadcast(
        trials.filter("chosen").select("bet_type", "threshold")
    )
    expected_return = F.col("chance") * F.col("payout")
    full_kelly = F.try_divide(expected_return - STAKE, F.col("payout") - STAKE)
    is_value_bet = (expected_return >= F.col("threshold")) & (expected_return > STAKE)
    allocations = tickets.join(chosen_thresholds, "bet_type", "left").select(
        *tickets.columns,
        expected_return.alias("expected_return"),
        zero_if_null(F.when(is_value_bet, full_kelly * rules.kelly_fraction)).alias(
            "share"
        ),
    )
    # Only selected tickets need the per-race total, so avoid shuffling the rest.
    selected = materialize(allocations.filter(F.col("share") != 0))
    skipped = allocations.filter(F.col("share") == 0).withColumn(
        "stake", F.lit(0).cast("long")
    )
    with_totals = with_group_aggregates(
        selected, ["race_id"], race_share=F.sum("share")
    )
    scale = F.least(F.try_divide(F.lit(rules.max_race_share), "race_share"), F.lit(1.0))
    stake = F.floor(F.col("share") * scale * rules.bankroll / STAKE) * STAKE
    return (
        with_totals.withColumn("stake", stake)
        .drop("race_share")
        .unionByName(skipped)
        .drop("share")
    )


def race_decisions(runners: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return each race in ``runners`` with its total ``staked`` or the reason it was skipped."""
    is_complete = F.count("*").eqNullSafe(F.min("field_size")).alias("is_whole")
    races = runners.groupBy("race_id", "race_date").agg(is_complete)
    races = races.join(
        build_lookup_table(tickets, ["race_id"], staked=F.sum("stake")),
        "race_id",
        "left",
    )
    bet, no_value, no_payout, incomplete_field = DECISIONS
    decision = F.when(F.col("staked") > 0, bet).when(F.col("staked") == 0, no_value)
    decision = decision.when(F.col("is_whole"), no_payout).otherwise(incomplete_field)
    staked = zero_if_null("staked").alias("staked")
    return races.select("race_id", "race_date", decision.alias("decision"), staked)


def staking_summary(tickets: DataFrame, decisions: DataFrame) -> DataFrame:
    """Summarize stakes, expected and actual returns per year and bet type, with ``ALL`` subtotals.

    ``flat_roi`` is the ROI of buying every candidate ticket, a baseline for ticket selection.
    The ``ALL`` rows also count the year's races by decision.
    """
    is_bet = F.col("stake") > 0
    grouping_sets = [["race_year", "bet_type"], ["race_year"]]
    totals = (
        tickets.withColumn("race_year", F.year("race_date"))
        .groupingSets(grouping_sets, "race_year", "bet_type")
        .agg(
            F.count("*").alias("ticket_count"),
            F.avg("paid").alias("flat_roi"),
            F.max("expected_return").alias("best_expected_return"),
            F.count_if(is_bet).alias("bet_count"),
            F.count_if(is_bet & (F.col("paid") > 0)).alias("hit_count"),
            F.sum("stake").alias("staked"),
            F.sum((F.col("stake") / STAKE).cast("long") * F.col("paid")).alias(
                "returned"
            ),
            F.try_divide(
                F.sum(F.col("stake") * F.col("expected_return")), F.sum("stake")
            ).alias("expected_roi"),
        )
    )
    race_counts = decisions.groupBy(F.year("race_date").alias("race_year")).agg(
        F.lit(ALL).alias("bet_type"),
        F.count("*").alias("race_count"),
        *(
            F.count_if(F.col("decision") == name).alias(f"{name}_races")
            for name in DECISIONS
        ),
    )
    return (
        totals.fillna({"bet_type": ALL})
        .join(race_counts, ["race_year", "bet_type"], "full")
        .fillna(0, ["ticket_count", "bet_count", "hit_count", "staked", "returned"])
        .withColumn("roi", percent("returned", "staked"))
        .withColumn("meets_goal", zero_if_null("roi") >= TARGET_ROI)
    )
