"""Win, place and finishing-order probabilities implied by win odds.

Finishing orders follow the Harville model: each successive place goes to a remaining horse in
proportion to its win probability. All functions expect cleaned starts and skip those without odds.
"""

import math
from collections.abc import Callable
from functools import cache
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions import returns
from formbook.functions.columns import alias_columns
from formbook.functions.parsing import to_tenths
from formbook.operators.crowding import route_by_skew
from formbook.operators.groups import (
    in_tile_pairs,
    build_lookup_table,
    tile_join,
    with_group_aggregates,
    with_cumulative_counts,
    with_small_group_aggregates,
)
from formbook.schemas import HORSE, START_KEY
from formbook.storage.scratch import materialize, materialize_with_metrics

ODDS_BANDS = 20
TRIFECTA_TICKETS = 10
PRICES_PER_BLOCK = 128


def with_race_share(df: DataFrame, weight: Column, output_col: str) -> DataFrame:
    """Add ``weight`` normalized to sum to 1 within each race."""
    with_totals = with_small_group_aggregates(df, "race_id", _total=F.sum(weight))
    return with_totals.withColumn(output_col, weight / F.col("_total")).drop("_total")


def with_market_probability(runners: DataFrame) -> DataFrame:
    """Add ``market_chance``: the inverse odds, normalized to remove the overround."""
    return with_race_share(runners, 1 / F.col("odds"), "market_chance")


def _select_starts_with_odds(starts: DataFrame, *columns: str) -> DataFrame:
    return starts.select("race_id", "odds", *columns).dropna(subset="odds")


def odds_calibration(starts: DataFrame, num_bands: int = ODDS_BANDS) -> DataFrame:
    """Compare actual and implied wins in equal-frequency odds bands, favourites to longshots."""
    aggs = {**returns.bet_totals(), "expected_wins": F.sum("market_chance")}
    runners = with_market_probability(_select_starts_with_odds(starts, "finish"))
    prices = materialize(runners.groupBy("odds").agg(*alias_columns(aggs)))
    band = F.floor(F.col("below") * num_bands / F.col("total")).cast("int") + 1
    return (
        with_cumulative_counts(prices, to_tenths("odds"), "race_count")
        .groupBy(band.alias("odds_band"))
        .agg(
            F.min("odds").alias("min_odds"),
            F.max("odds").alias("max_odds"),
            *(F.sum(name).alias(name) for name in aggs),
        )
        .withColumn("roi", returns.roi())
        .drop("win_tenths")
    )


def compute_place_probabilities(
    runners: DataFrame, weight: Column, block_prices: int = PRICES_PER_BLOCK
) -> DataFrame:
    """Compute ``win_chance``, ``top2_chance`` and ``top3_chance`` per start from relative weights.

    Horses with equal weights are grouped, and finishing orders are never enumerated. Races with
    more than ``block_prices`` runners are split into price blocks, joined pairwise across tasks.
    """
    price_key = ["race_id", "weight"]
    horse_count = F.count("*").alias("horses")
    columns = [*START_KEY, "win_chance", "top2_chance", "top3_chance"]
    weighted = runners.select(*START_KEY, weight.alias("weight"))
    with_counts = with_small_group_aggregates(weighted, "race_id", runners=F.count("*"))
    is_oversized = F.col("runners") > block_prices
    with_counts, metrics = materialize_with_metrics(
        with_counts, oversized=F.count_if(is_oversized)
    )

    prices = (
        with_counts.filter(~is_oversized)
        .groupBy(price_key)
        .agg(horse_count, F.collect_list(HORSE).alias("ids"))
    )
    probabilities = (
        _compute_probabilities_by_price(prices)
        .withColumn(HORSE, F.explode("ids"))
        .select(columns)
    )
    if not metrics["oversized"]:
        return probabilities
    oversized = with_counts.filter(is_oversized)
    by_price = _compute_probabilities_by_block(
        oversized.groupBy(price_key).agg(horse_count), block_prices
    )
    return probabilities.union(oversized.join(by_price, price_key).select(columns))


def _sum_over_field(term: Callable[[Column], Column]) -> Column:
    return F.aggregate("field", F.lit(0.0), lambda acc, entry: acc + term(entry))


def _with_second_place_factor(own: Column) -> Column:
    """Add the second-place factor ``first``.

    Multiplying it by another horse's weight gives that horse's probability of finishing second
    behind this one. Like ``first_two``, it is null if the field is so small that all horses place.
    """
    pool, weight = F.col("pool"), own["weight"]
    return own.withField(
        "first", F.when(F.col("runners") > 2, weight / pool / (pool - weight))
    )


def _with_third_place_factor(own: Column) -> Column:
    """Add ``first_two``, the factor for finishing third behind a pair that includes this horse."""

    def pair_term(other: Column) -> Column:
        either_order = own["first"] * other["weight"] + other["first"] * own["weight"]
        pair_factor = either_order / (F.col("pool") - own["weight"] - other["weight"])
        same_price_term = F.when(
            own["horses"] > 1, (own["horses"] - 1) * pair_factor
        ).otherwise(0.0)
        other_price_term = F.when(
            other["weight"] != own["weight"], other["horses"] * pair_factor
        )
        return other_price_term.otherwise(same_price_term)

    return own.withField(
        "first_two", F.when(F.col("runners") > 3, _sum_over_field(pair_term))
    )


def _field_totals() -> dict[str, Column]:
    return {
        "pool": F.sum(F.col("weight") * F.col("horses")),
        "runners": F.sum("horses"),
    }


def _compute_probabilities_by_price(prices: DataFrame) -> DataFrame:
    entry = F.struct(*prices.drop("race_id").columns)
    races = prices.groupBy("race_id").agg(
        F.sort_array(F.collect_list(entry)).alias("field"),
        *alias_columns(_field_totals()),
    )
    field = F.transform("field", _with_third_place_factor)
    factors = races.withColumn(
        "field", F.transform("field", _with_second_place_factor)
    ).withColumn("field", field)
    with_totals = factors.withColumns(
        {
            "any_first": _sum_over_field(
                lambda entry: entry["horses"] * entry["first"]
            ),
            "any_first_two": _sum_over_field(
                lambda entry: entry["horses"] * entry["first_two"]
            )
            / 2,
        }
    )
    return _with_probabilities(with_totals.select("*", F.inline_outer("field")))


def _compute_probabilities_by_block(prices: DataFrame, block_prices: int) -> DataFrame:
    num_blocks = F.ceil(F.count("*") / block_prices)
    prices = with_group_aggregates(
        prices, ["race_id"], blocks=num_blocks, **_field_totals()
    )
    race_key = ["race_id", "pool", "runners"]
    block_id = F.pmod(F.xxhash64("weight"), "blocks")
    entries = F.collect_list(
        _with_second_place_factor(F.struct("weight", "horses"))
    ).alias("field")
    blocks = materialize(
        prices.groupBy(*race_key, block_id.alias("block")).agg(entries)
    )

    tiles = in_tile_pairs(blocks, ["race_id"], "block", tile_rows=2).drop("block")
    pairs = tile_join(tiles.withColumnRenamed("field", "own"), tiles, race_key)
    partial_sums = pairs.select(
        *race_key, F.inline(F.transform("own", _with_third_place_factor))
    )
    by_price = partial_sums.groupBy(*race_key, "weight", "horses", "first")
    factors = by_price.agg(F.sum("first_two").alias("first_two"))
    with_totals = with_group_aggregates(
        materialize(factors),
        ["race_id"],
        any_first=F.sum(F.col("horses") * F.col("first")),
        any_first_two=F.sum(F.col("horses") * F.col("first_two")) / 2,
    )
    return _with_probabilities(with_totals)


def _with_probabilities(prices: DataFrame) -> DataFrame:
    weight = F.col("weight")
    win = weight / F.col("pool")
    top2 = win + weight * (F.col("any_first") - F.col("first"))
    top3 = top2 + weight * (F.col("any_first_two") - F.col("first_two"))
    max_probability = F.lit(1.0)
    return prices.withColumns(
        {
            "win_chance": win,
            "top2_chance": F.least(top2, max_probability),
            "top3_chance": F.least(top3, max_probability),
        }
    )


def market_place_chances(starts: DataFrame) -> DataFrame:
    """Compute each runner's market-implied win, top-two and top-three probabilities."""
    return compute_place_probabilities(
        _select_starts_with_odds(starts, HORSE), 1 / F.col("odds")
    )


def finish_order_probability(*win_probabilities: Column) -> Column:
    """Return the probability that the given horses fill the top places in the given order."""
    probability, remaining = F.lit(1.0), F.lit(1.0)
    for win_probability in win_probabilities:
        probability = F.try_divide(probability * win_probability, remaining)
        remaining = remaining - win_probability
    return probability


@cache
def _get_candidate_orders(tickets: int) -> list[list[int]]:
    """Return the permutations of zero-based odds ranks that can be among the top ``tickets``.

    Substituting a horse with shorter odds never lowers a ticket's probability. An order that at
    least ``tickets`` others match or beat in every place can therefore be pruned for any odds.
    """
    orders = list(permutations(range(tickets + 2), 3))

    def count_dominating_orders(order: tuple[int, ...]) -> int:
        first, second, third = order
        return sum(a <= first and b <= second and c <= third for a, b, c in orders) - 1

    return [list(order) for order in orders if count_dominating_orders(order) < tickets]


def _select_favourites(runners: DataFrame, top_n: int) -> DataFrame:
    """Return each race's ``top_n`` runners by shortest odds, with ``rank`` and ``market_chance``."""
    rank = F.row_number().over(Window.partitionBy("race_id").orderBy("odds", HORSE))

    def select_top_n(df: DataFrame) -> DataFrame:
        return df.withColumn("rank", rank).filter(F.col("rank") <= top_n)

    def select_top_n_skewed(df: DataFrame) -> DataFrame:
        # Reading directly from a materialized table lets both ranks and totals reduce map-side.
        pools = build_lookup_table(df, ["race_id"], pool=F.sum(1 / F.col("odds")))
        probability = 1 / F.col("odds") / F.col("pool")
        favourites = select_top_n(df).join(pools, "race_id")
        return favourites.withColumn("market_chance", probability).drop("pool")

    return route_by_skew(
        runners,
        "race_id",
        ordinary=lambda df: select_top_n(with_market_probability(df)),
        crowded=select_top_n_skewed,
    )


def trifecta_probabilities(
    starts: DataFrame, tickets: int = TRIFECTA_TICKETS
) -> DataFrame:
    """Return each race's most probable trifecta tickets with their break-even payouts."""
    entry = F.struct("rank", HORSE, "market_chance")
    fields = (
        _select_favourites(_select_starts_with_odds(starts, HORSE), tickets + 2)
        .groupBy("race_id")
        .agg(F.sort_array(F.collect_list(entry)).alias("field"))
    )
    places = ("first_horse", "second_horse", "third_horse")

    def build_ticket(order: Column) -> Column:
        """Build a ticket struct that sorts by descending probability, nulls last."""
        picks = [F.get("field", order[place]) for place in range(len(places))]
        probability = finish_order_probability(
            *(pick["market_chance"] for pick in picks)
        )
        horses = (pick[HORSE].alias(place) for pick, place in zip(picks, places))
        return F.struct(
            F.coalesce(-probability, F.lit(math.inf)).alias("order"), *horses
        )

    # Rank each race's few dozen candidates within its row, so no task holds all races' candidates.
    candidate_orders = F.lit(_get_candidate_orders(tickets))
    orders = F.filter(
        candidate_orders, lambda order: F.array_max(order) < F.size("field")
    )
    top_tickets = F.slice(F.sort_array(F.transform(orders, build_ticket)), 1, tickets)
    probability = -F.nullif(F.col("ticket.order"), F.lit(math.inf))
    return fields.select(
        "race_id", F.posexplode(top_tickets).alias("ahead", "ticket")
    ).select(
        "race_id",
        (F.col("ahead") + 1).alias("ticket_rank"),
        *(F.col("ticket")[place].alias(place) for place in places),
        probability.alias("probability"),
        (returns.STAKE / probability).alias("fair_amount"),
    )
