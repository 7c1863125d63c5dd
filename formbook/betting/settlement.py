"""Settlement of place and combination bets on cleaned starts against actual payouts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.betting.market import with_market_probability
from formbook.features.cleaning import payout_lines
from formbook.features.returns import MIN_JOCKEY_RIDES
from formbook.functions.columns import all_of, all_not_null, alias_columns, zero_if_null
from formbook.functions.returns import STAKE
from formbook.operators.crowding import repartition_bounded, has_hot_keys
from formbook.operators.groups import build_lookup_table, disable_broadcast
from formbook.schemas import HORSE, JOCKEY, PAYOUT_SLOTS, START_KEY
from formbook.storage.scratch import materialize

WIN = "tansho"
PLACE = "fukusho"
BRACKET_QUINELLA = "wakuren"
WIDE = "wide"

# Combination bet type -> (number of top places on a ticket, whether their order matters).
COMBINATIONS = {
    "umaren": (2, False),
    "umatan": (2, True),
    "sanrenfuku": (3, False),
    "sanrentan": (3, True),
}

# Bet type -> finishing positions covered by each payout slot, in slot order.
PAID_POSITIONS = {
    **{
        name: [[slot + 1] for slot in range(PAYOUT_SLOTS[name])]
        for name in (WIN, PLACE)
    },
    **{
        name: [list(range(1, num_horses + 1))]
        for name, (num_horses, _) in COMBINATIONS.items()
    },
    BRACKET_QUINELLA: [[1, 2]],
    WIDE: [[1, 2], [1, 3], [2, 3], [1, 4], [2, 4], [1, 5], [2, 5]],
}


def with_paid_position(starts: DataFrame) -> DataFrame:
    """Filter to starts in the paying places and add ``position``.

    ``position`` is the finishing position, with dead heats broken by horse number.
    """
    num_slots = PAYOUT_SLOTS[PLACE]
    dead_heat_window = Window.partitionBy("race_id", "finish").orderBy(
        F.asc_nulls_last("horse_number"), HORSE
    )
    return (
        starts.filter(F.col("finish") <= num_slots)
        .withColumn("position", F.row_number().over(dead_heat_window))
        .filter(F.col("position") <= num_slots)
        .withColumn("position", F.col("finish") + F.col("position") - 1)
    )


def get_winning_tickets(starts: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return each payout slot with its winning horse or bracket numbers as ``selection``.

    ``status`` is ``named`` if the selection is resolved, ``extra_slot`` for additional dead-heat
    slots, whose order is unknown, and ``incomplete`` if any position lacks exactly one number.
    """
    finisher = F.struct("position", "horse_number", "bracket")
    top_finishers = build_lookup_table(
        with_paid_position(starts), ["race_id"], holders=F.collect_list(finisher)
    )
    bet_type = F.col("bet_type")

    def get_number_at(position: Column) -> Column:
        matches = F.filter("holders", lambda start: start["position"] == position)
        numbers = F.when(bet_type == BRACKET_QUINELLA, matches["bracket"]).otherwise(
            matches["horse_number"]
        )
        return F.when(F.size(numbers) == 1, F.get(numbers, 0))

    by_type = (
        F.when(bet_type == name, F.lit(slots)) for name, slots in PAID_POSITIONS.items()
    )
    positions = F.try_element_at(F.coalesce(*by_type), "slot")
    payout_slots = payout_lines(payouts).join(
        disable_broadcast(top_finishers), "race_id", "left"
    )
    payout_slots = payout_slots.withColumn(
        "numbers", F.transform(positions, get_number_at)
    )
    status = F.when(F.isnull("numbers"), "extra_slot")
    status = status.when(F.exists("numbers", F.isnull), "incomplete")
    is_ordered = bet_type.isin(
        [name for name, (_, ordered) in COMBINATIONS.items() if ordered]
    )
    numbers = F.when(is_ordered, F.col("numbers")).otherwise(F.sort_array("numbers"))
    return payout_slots.select(
        *("race_id", "bet_type", "slot", "amount"),
        status.otherwise("named").alias("status"),
        F.when(status.isNull(), F.array_join(numbers, "-")).alias("selection"),
    )


def bracket_quinella_tickets(starts: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return every bracket pair with its market-implied probability and payout on a stake of 100.

    Runner-pair probabilities factor into per-bracket sums, which avoids a self-join on runners.
    """
    starts = materialize(
        starts.select(*START_KEY, "horse_number", "bracket", "finish", "odds")
    )
    win_probability = F.col("market_chance")
    lead_factor = F.try_divide(win_probability, 1 - win_probability)
    aggs = {
        "runners": F.count("*"),
        "share": F.sum(win_probability),
        "lead": F.sum(lead_factor),
    }
    totals = F.struct(
        *alias_columns(aggs), F.sum(lead_factor * win_probability).alias("itself")
    )
    starts_with_odds = starts.dropna(subset="odds")
    if not has_hot_keys(starts_with_odds, "race_id"):
        starts_with_odds = repartition_bounded(starts_with_odds, "race_id")
    runners = with_market_probability(starts_with_odds).dropna(subset="bracket")
    brackets = runners.groupBy("race_id", "bracket").agg(totals)
    low, high = (
        brackets.toDF("race_id", f"{side}_bracket", side) for side in ("low", "high")
    )
    pairs = low.join(disable_broadcast(high), "race_id").filter(
        "low_bracket < high_bracket OR low_bracket = high_bracket AND low.runners > 1"
    )
    probability = F.expr(
        "low.lead * high.share + if(low_bracket < high_bracket, high.lead * low.share, -low.itself)"
    )

    is_first_slot = F.col("slot") == 1
    race_payouts = build_lookup_table(
        get_winning_tickets(starts, payouts).filter(
            F.col("bet_type") == BRACKET_QUINELLA
        ),
        ["race_id"],
        amount=F.min(F.when(is_first_slot, F.col("amount"))),
        selection=F.when(F.count("*") == 1, F.min("selection")),
    )
    is_hit = F.col("selection") == F.concat_ws("-", "low_bracket", "high_bracket")
    status = F.when(F.isnull("amount"), "no_payout").when(
        F.isnull("selection"), "unsettled"
    )
    return pairs.join(race_payouts, "race_id", "left").select(
        *("race_id", "low_bracket", "high_bracket"),
        probability.alias("probability"),
        F.try_divide(F.lit(STAKE), probability).alias("fair_amount"),
        status.when(is_hit, "hit").otherwise("miss").alias("status"),
        F.when(is_hit, F.col("amount")).when(~is_hit, 0).alias("returned"),
    )


def with_place_return(starts: DataFrame, payouts: DataFrame) -> DataFrame:
    """Add ``place_return``: the payout on a place bet of 100, or null if the race paid no places."""
    placed = with_paid_position(starts).select(
        *START_KEY, F.col("position").alias("slot")
    )
    slots = payout_lines(payouts, [PLACE]).join(
        disable_broadcast(placed), ["race_id", "slot"], "left"
    )
    payout_entries = F.collect_list(
        F.when(F.col(HORSE).isNotNull(), F.struct(HORSE, "amount"))
    )
    amounts = build_lookup_table(
        slots, ["race_id"], amounts=F.map_from_entries(payout_entries)
    )
    payout = F.when(
        F.col("amounts").isNotNull(), zero_if_null(F.try_element_at("amounts", HORSE))
    )
    # Shuffle starts only by race, so downstream per-race windows can reuse the partitioning.
    settled = starts.join(disable_broadcast(amounts), "race_id", "left")
    return settled.withColumn("place_return", payout).drop("amounts")


def _aggregate_tickets(
    tickets: DataFrame, keys: list[str], payout_col: str
) -> DataFrame:
    totals = tickets.groupBy(*keys).agg(
        F.count("*").alias("bet_count"),
        F.count_if(F.col(payout_col) > 0).alias("hit_count"),
        F.sum(payout_col).alias("returned"),
    )
    return totals.withColumn("roi", F.col("returned") / F.col("bet_count"))


def place_bet_roi(
    starts: DataFrame, payouts: DataFrame, min_bets: int = MIN_JOCKEY_RIDES
) -> DataFrame:
    """Compute ROI per jockey and surface for a place bet of 100 on every ride with odds."""
    rides = materialize(
        starts.select(
            *START_KEY, "horse_number", "finish", "odds", JOCKEY, "track_type"
        )
    )
    bets = with_place_return(rides, payouts).filter(
        all_not_null("odds", JOCKEY, "place_return")
    )
    totals = _aggregate_tickets(bets, [JOCKEY, "track_type"], "place_return")
    return totals.filter(F.col("bet_count") >= min_bets)


def favourites_combination_roi(starts: DataFrame, payouts: DataFrame) -> DataFrame:
    """Compute yearly ROI per combination bet for one ticket on the favourites in popularity order.

    Races are excluded unless the top three finishers and the three favourites are both unambiguous.
    """
    ranks = (1, 2, 3)
    is_unambiguous = all_of(
        F.count_if(F.col(name) == rank) == 1
        for name in ("popularity", "finish")
        for rank in ranks
    )
    finishes = (
        F.min(F.when(F.col("popularity") == rank, zero_if_null("finish")))
        for rank in ranks
    )
    races = starts.groupBy("race_id").agg(
        F.year(F.min("race_date")).alias("race_year"),
        is_unambiguous.alias("unambiguous"),
        F.array(*finishes).alias("favourite_finishes"),
    )

    hit_exprs = []
    for bet_type, (num_horses, ordered) in COMBINATIONS.items():
        positions = F.slice("favourite_finishes", 1, num_horses)
        is_hit = (positions if ordered else F.sort_array(positions)) == F.lit(
            list(ranks[:num_horses])
        )
        hit_exprs.append(F.when(F.col("bet_type") == bet_type, is_hit))
    first_slot_payouts = payout_lines(payouts, COMBINATIONS).filter(F.col("slot") == 1)
    tickets = races.filter("unambiguous").join(
        disable_broadcast(first_slot_payouts), "race_id"
    )
    settled = tickets.withColumn(
        "paid", F.when(F.coalesce(*hit_exprs), F.col("amount")).otherwise(0)
    )
    return _aggregate_tickets(settled, ["race_year", "bet_type"], "paid")
