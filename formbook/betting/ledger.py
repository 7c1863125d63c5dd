"""Ledger of value bets selected at live odds and settled at final odds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import alias_columns, zero_if_null
from formbook.functions.parsing import to_tenths
from formbook.functions.returns import TARGET_ROI, STAKE
from formbook.schemas import DELETE, START_KEY

SEASON = "race_year"
SEASON_TOTAL_COLUMNS = (
    "open_count",
    "void_count",
    "won_count",
    "lost_count",
    "won_tenths",
)


def settle_bets(forecasts: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Settle every forecast runner, backed or not, against the latest change event for its start.

    ``stake`` is 100 for a value bet and 0 otherwise. A deleted start is ``void`` and its stake is
    refunded. A start without final odds is still ``open``. All others are ``won`` or ``lost``, and
    a dead heat pays in full.
    """
    is_deleted = F.col("change_kind").eqNullSafe(DELETE)
    status = F.col("status")
    bets = forecasts.join(latest_changes, list(START_KEY), "left").select(
        *(*START_KEY, "live_odds", "win_probability"),
        F.when(F.col("is_value"), STAKE).otherwise(0).alias("stake"),
        F.when(is_deleted, "void")
        .when(F.col("odds").isNull(), "open")
        .when(F.col("finish") == 1, "won")
        .otherwise("lost")
        .alias("status"),
        F.when(~is_deleted, F.col("odds")).alias("final_odds"),
    )
    unit_return = F.when(status == "won", F.col("final_odds"))
    unit_return = unit_return.when(status == "void", 1.0).when(status == "lost", 0.0)
    profit = F.col("stake") * unit_return - F.col("stake")
    return bets.withColumns({"unit_return": unit_return, "profit": profit})


def aggregate_season_totals(bets: DataFrame, sign: int = 1) -> DataFrame:
    """Aggregate bets per race year as integers that sum exactly. A ``sign`` of -1 retracts them."""
    status = F.col("status")
    aggs = {
        f"{name}_count": F.count_if(status == name)
        for name in ("open", "void", "won", "lost")
    }
    aggs["won_tenths"] = zero_if_null(
        F.sum(F.when(status == "won", to_tenths("final_odds")))
    )
    by_season = bets.filter(F.col("stake") > 0).groupBy(
        F.substring("race_id", 1, 4).alias(SEASON)
    )
    return by_season.agg(
        *alias_columns({name: aggs[name] * sign for name in SEASON_TOTAL_COLUMNS})
    )


def compute_season_standings(season_totals: DataFrame) -> DataFrame:
    """Compute yearly stakes, returns and ROI of won and lost bets, and check the ROI target."""
    staked = (F.col("won_count") + F.col("lost_count")) * STAKE
    returned = F.col("won_tenths") * (STAKE // 10)
    standings = {
        "staked": staked,
        "returned": returned,
        "roi": F.try_divide(returned, staked) * 100,
        "reaches_goal": (staked > 0) & (returned * 100 >= staked * TARGET_ROI),
    }
    return season_totals.withColumns(standings).drop("won_tenths")
