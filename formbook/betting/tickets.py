"""Tickets for all eight bet types, with model probability, estimated payout and settlement.

Only win odds are known before a race. Any other ticket's payout is estimated from its
market-implied probability and from that pool's payout rate in the training years.

A race has hundreds of tickets but only a dozen runners. Its field and its payouts are therefore
stored as one row, which is exploded into tickets on read, without a shuffle.
"""

from collections.abc import Callable
from datetime import date
from functools import partial, reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.betting.market import finish_order_probability
from formbook.betting.settlement import (
    BRACKET_QUINELLA,
    PAID_POSITIONS,
    PLACE,
    WIDE,
    WIN,
    with_paid_position,
)
from formbook.features.cleaning import payout_lines
from formbook.functions.columns import (
    ColumnOrName,
    all_of,
    as_column,
    alias_columns,
    zero_if_null,
)
from formbook.functions.returns import STAKE
from formbook.operators.groups import disable_broadcast
from formbook.schemas import HORSE, PAYOUT_SLOTS
from formbook.storage.scratch import materialize, materialize_with_metrics

# A field smaller than this pays two places instead of three.
THREE_PLACE_FIELD = 8

# Every probability is computed twice: from the model's predictions and from the market odds.
_PROBABILITY_COLUMNS = ("chance", "market_chance")
_RACE_COLUMNS = ["race_id", "race_date"]
_TILE_RUNNERS = 64


def price_tickets(
    runners: DataFrame,
    payouts: DataFrame,
    train_through: date,
    min_expected_return: float,
) -> DataFrame:
    """Return the tickets of every pool that paid out, with ``chance``, ``payout`` and ``paid``.

    ``runners`` must hold complete fields of clean starts with odds, ``market_chance`` and
    ``win_probability``. ``selection`` lists a ticket's horses or brackets. ``paid`` is the actual
    return on a stake of 100; in a dead heat, a bet on the first places gets its pool's minimum
    payout.

    All one- and two-horse tickets are included. Three-horse tickets are included only if their
    expected return is at least ``min_expected_return``; a leading pair is pruned only when no
    third horse could bring it up to that threshold.
    """
    tiles = _split_into_tiles(_fields(runners, payouts))
    singles = tiles.withColumn("a", F.explode(_tile_picks()))
    pairs = singles.withColumn("b", F.explode("field")).filter("a.horse != b.horse")
    single_and_pair_tickets = _build_single_and_pair_tickets(tiles, singles, pairs)
    winning_triples = _build_triple_tickets(
        pairs.filter(_is_winning_selection("a", "b")), _is_winning_selection
    )
    payout_rates = _estimate_payout_rates(
        single_and_pair_tickets.union(winning_triples), train_through
    )

    # Pruning bound: a trio's edge is at most that of its best permutation, and a third horse's
    # edge is at most the race's maximum.
    max_payout_rate = max(
        payout_rates.get(name) or 0.0 for name in ("sanrenfuku", "sanrentan")
    )

    def pair_return_factor(*pair: str) -> Column:
        model, market = (
            finish_order_probability(*_get_pick_values(view, *pair), F.lit(1.0))
            for view in _PROBABILITY_COLUMNS
        )
        return max_payout_rate * F.try_divide(model, market) * (1 + 1e-9)

    def can_meet_threshold(first: str, second: str, third: str) -> Column:
        return (
            pair_return_factor(first, second) * _edge(F.col(third))
            >= min_expected_return
        )

    rate_cases = (
        F.when(F.col("bet_type") == name, rate) for name, rate in payout_rates.items()
    )
    estimated_payout = F.try_divide(
        F.coalesce(F.lit(None).cast("double"), *rate_cases), "market_chance"
    )
    payout = F.coalesce(STAKE * F.col("odds"), estimated_payout)
    candidate_pairs = pairs.filter(
        pair_return_factor("a", "b") * F.col("best_edge") >= min_expected_return
    )
    triple_tickets = _build_triple_tickets(candidate_pairs, can_meet_threshold)
    tickets = single_and_pair_tickets.union(
        triple_tickets.filter(F.col("chance") * payout >= min_expected_return)
    )
    return tickets.select(
        *_RACE_COLUMNS,
        "bet_type",
        "selection",
        "chance",
        payout.alias("payout"),
        "paid",
    )


def _fields(runners: DataFrame, payouts: DataFrame) -> DataFrame:
    """Return one row per race with payouts: a ``field`` array and a slot-to-amount map per bet type."""
    renamed = runners.withColumnsRenamed({HORSE: "horse", "win_probability": "chance"})
    picks = F.sort_array(
        F.collect_list(
            F.struct("horse", "bracket", "odds", "finish", *_PROBABILITY_COLUMNS)
        )
    )
    fields = renamed.groupBy(*_RACE_COLUMNS, "field_size").agg(picks.alias("field"))
    position_by_horse = F.map_from_entries(F.collect_list(F.struct(HORSE, "position")))
    positions = (
        with_paid_position(runners)
        .groupBy("race_id")
        .agg(position_by_horse.alias("positions"))
    )

    def collect_payout_map(bet_type: str) -> Column:
        entry = F.when(F.col("bet_type") == bet_type, F.struct("slot", "amount"))
        return F.map_from_entries(F.collect_list(entry)).alias(bet_type)

    def with_position(pick: Column) -> Column:
        return pick.withField("position", F.try_element_at("positions", pick["horse"]))

    (min_race_id,) = runners.agg(F.min("race_id")).first()
    payout_rows = payout_lines(payouts).filter(F.col("race_id") >= min_race_id)
    pools = payout_rows.groupBy("race_id").agg(*map(collect_payout_map, PAYOUT_SLOTS))
    return (
        fields.join(disable_broadcast(pools), "race_id")
        .join(disable_broadcast(positions), "race_id", "left")
        .withColumn("field", F.transform("field", with_position))
        .drop("positions")
    )


def _split_into_tiles(fields: DataFrame) -> DataFrame:
    """Materialize the fields with their pairwise sums, one row per ``tile`` (chunk) of first horses.

    A normal field fits in one tile. An oversized field's tiles are repartitioned across tasks.
    """
    field = F.col("field")
    fits_one_tile = F.size("field") <= _TILE_RUNNERS
    tile_columns = {
        "field": _with_pair_sums(field, F.when(fits_one_tile, field)),
        "tile": F.lit(0),
    }
    tiles, metrics = materialize_with_metrics(
        fields.withColumns(tile_columns), large=F.count_if(~fits_one_tile)
    )
    if metrics.large:
        num_partitions = int(
            fields.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        last_tile = ((F.size(field) - 1) / _TILE_RUNNERS).cast("int")
        merged_field = F.flatten(
            F.collect_list(field).over(Window.partitionBy("race_id"))
        )
        large_field_tiles = (
            tiles.filter(~fits_one_tile)
            .withColumn("tile", F.explode(F.sequence(F.lit(0), last_tile)))
            .repartition(num_partitions, "race_id", "tile")
            .withColumn("field", _with_pair_sums(_tile_picks(), field))
            .withColumn("field", F.sort_array(merged_field))
            .repartition(num_partitions, "race_id", "tile")
        )
        tiles = tiles.filter(fits_one_tile).union(materialize(large_field_tiles))
    pair_totals = {
        f"any_pair_{view}": _array_sum(field[f"ahead_{view}"]) / 2
        for view in _PROBABILITY_COLUMNS
    }
    return tiles.withColumns(
        {"best_edge": F.array_max(F.transform(field, _edge)), **pair_totals}
    )


def _tile_picks() -> Column:
    return F.slice("field", F.col("tile") * _TILE_RUNNERS + 1, _TILE_RUNNERS)


def _with_pair_sums(picks: Column, field: Column) -> Column:
    """Add each pick's sums of ``_any_order_probability`` and ``_third_place_factor`` over its rivals."""

    def add_sums(pick: Column) -> Column:
        rivals = F.filter(field, lambda rival: rival["horse"] != pick["horse"])

        def sum_over_rivals(term: Callable[[Column], Column]) -> Column:
            return F.aggregate(
                rivals, F.lit(0.0), lambda total, rival: total + term(rival)
            )

        enriched = pick
        for view in _PROBABILITY_COLUMNS:
            for name, term in (
                (f"top2_{view}", _any_order_probability),
                (f"ahead_{view}", _third_place_factor),
            ):
                enriched = enriched.withField(
                    name, sum_over_rivals(partial(term, view, pick))
                )
        return enriched

    return F.transform(picks, add_sums)


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _edge(pick: Column) -> Column:
    return pick["chance"] / pick["market_chance"]


def _get_pick_values(field_name: str, *picks: ColumnOrName) -> list[Column]:
    return [as_column(pick)[field_name] for pick in picks]


def _any_order_probability(view: str, *picks: ColumnOrName) -> Column:
    return sum(
        finish_order_probability(*order)
        for order in permutations(_get_pick_values(view, *picks))
    )


def _third_place_factor(view: str, *pair: ColumnOrName) -> Column:
    """Return the factor that converts a horse's win probability to P(third behind this pair)."""
    return F.try_divide(
        _any_order_probability(view, *pair), 1 - sum(_get_pick_values(view, *pair))
    )


def _is_winning_selection(*picks: str, ordered: bool = True) -> Column:
    finishes = F.array(*_get_pick_values("finish", *picks))
    finishes = finishes if ordered else F.sort_array(finishes)
    # Horses in a dead heat share the better position, so compare with <= rather than ==.
    return all_of(F.get(finishes, index) <= index + 1 for index in range(len(picks)))


def _build_tickets(
    rows: DataFrame,
    bet_type: str,
    picks: str,
    probability_fn: Callable[[str], Column],
    came_in: Column | None = None,
    slot: Column | None = None,
    **overrides: Column,
) -> DataFrame:
    """Build one ticket per row whose pool paid out.

    A ticket is paid the amount in ``slot`` if one is given, otherwise the pool's minimum payout
    when ``came_in`` is true.
    """
    pool = F.col(bet_type)
    min_payout = F.array_min(F.map_values(pool))
    columns = {
        "bet_type": F.lit(bet_type),
        "selection": F.array(*_get_pick_values("horse", *picks)),
        **{view: probability_fn(view) for view in _PROBABILITY_COLUMNS},
        "odds": F.lit(None).cast("double"),
        "paid": zero_if_null(
            F.when(came_in, min_payout) if slot is None else pool[slot]
        ),
    }
    return rows.filter(F.size(pool) > 0).select(
        *_RACE_COLUMNS, *alias_columns(columns | overrides)
    )


def _build_ordered_tickets(
    rows: DataFrame, bet_type: str, picks: str, **overrides: Column
) -> DataFrame:
    def probability(view: str) -> Column:
        return finish_order_probability(*_get_pick_values(view, *picks))

    return _build_tickets(
        rows,
        bet_type,
        picks,
        probability,
        came_in=_is_winning_selection(*picks),
        **overrides,
    )


def _build_unordered_tickets(rows: DataFrame, bet_type: str, picks: str) -> DataFrame:
    is_winner = _is_winning_selection(*picks, ordered=False)
    return _build_tickets(
        rows,
        bet_type,
        picks,
        lambda view: _any_order_probability(view, *picks),
        came_in=is_winner,
    )


def _build_single_and_pair_tickets(
    tiles: DataFrame, singles: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Build all tickets on one horse, two horses or two brackets."""
    unordered_pairs = pairs.filter("a.horse < b.horse")
    ticket_dfs = [
        _build_ordered_tickets(singles, WIN, "a", odds=F.col("a.odds")),
        _build_ordered_tickets(pairs, "umatan", "ab"),
        _build_unordered_tickets(unordered_pairs, "umaren", "ab"),
        _build_bracket_tickets(tiles.filter("tile = 0")),
        *_build_place_and_wide_tickets(singles, unordered_pairs),
    ]
    return reduce(DataFrame.unionByName, ticket_dfs)


def _build_bracket_tickets(fields: DataFrame) -> DataFrame:
    """Build bracket quinella tickets from per-bracket totals, without exploding horse pairs."""
    is_same_bracket = F.col("a.number") == F.col("b.number")

    def build_bracket(number: Column) -> Column:
        picks = F.filter("field", lambda pick: pick["bracket"] == number)
        totals = {view: _array_sum(picks[view]) for view in _PROBABILITY_COLUMNS}
        return F.struct(*alias_columns({"number": number, "picks": picks, **totals}))

    def ordered_probability(view: str, first: str, second: str) -> Column:
        def probability_for_winner(win_probability: Column) -> Column:
            return finish_order_probability(
                win_probability,
                F.col(second)[view]
                - F.when(is_same_bracket, win_probability).otherwise(0.0),
            )

        return _array_sum(F.transform(f"{first}.picks.{view}", probability_for_winner))

    def probability(view: str) -> Column:
        return ordered_probability(view, "a", "b") + F.when(
            is_same_bracket, 0.0
        ).otherwise(ordered_probability(view, "b", "a"))

    def finished_in_order(first: str, second: str) -> Column:
        def is_winner_with_runner_up(pick: Column) -> Column:
            others = F.filter(
                f"{second}.picks", lambda other: other["horse"] != pick["horse"]
            )
            return (pick["finish"] <= 1) & (F.array_min(others["finish"]) <= 2)

        return F.exists(f"{first}.picks", is_winner_with_runner_up)

    bracket_numbers = F.array_distinct(F.array_compact("field.bracket"))
    bracket_pairs = (
        fields.withColumn("brackets", F.transform(bracket_numbers, build_bracket))
        .withColumn("a", F.explode_outer("brackets"))
        .withColumn("b", F.explode_outer("brackets"))
        .filter(
            (F.col("a.number") < F.col("b.number"))
            | (is_same_bracket & (F.size("a.picks") > 1))
        )
    )
    selection = F.array(*_get_pick_values("number", "a", "b")).cast("array<string>")
    return _build_tickets(
        bracket_pairs,
        BRACKET_QUINELLA,
        "",
        probability,
        finished_in_order("a", "b") | finished_in_order("b", "a"),
        selection=selection,
    )


def _build_place_and_wide_tickets(
    singles: DataFrame, unordered_pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Build place and wide tickets from pairwise sums, without exploding horse triples."""

    def place_probability(view: str) -> Column:
        third_place_probability = F.col(f"a.{view}") * (
            F.col(f"any_pair_{view}") - F.col(f"a.ahead_{view}")
        )
        pays_three_places = F.col("field_size") >= THREE_PLACE_FIELD
        return F.col(f"a.top2_{view}") + F.when(
            pays_three_places, third_place_probability
        ).otherwise(0.0)

    def wide_probability(view: str) -> Column:
        third_place_terms = (
            F.col(f"{last}.{view}")
            * (F.col(f"{first}.ahead_{view}") - _third_place_factor(view, "a", "b"))
            for first, last in ("ab", "ba")
        )
        probability = _any_order_probability(view, "a", "b") + sum(third_place_terms)
        return F.when(F.col("field_size") > 3, probability).otherwise(1.0)

    positions = F.sort_array(F.array(*_get_pick_values("position", "a", "b")))
    slot = F.array_position(F.lit(PAID_POSITIONS[WIDE]), positions).cast("int")
    return (
        _build_tickets(
            singles.filter(F.size("field") > 1),
            PLACE,
            "a",
            place_probability,
            slot=F.col("a.position"),
        ),
        _build_tickets(unordered_pairs, WIDE, "ab", wide_probability, slot=slot),
    )


def _build_triple_tickets(
    pairs: DataFrame, predicate: Callable[..., Column]
) -> DataFrame:
    """Extend ``pairs`` to trifectas that satisfy ``predicate``, plus one trio per distinct horse set."""
    triples = pairs.withColumn("c", F.explode("field")).filter(
        "c.horse NOT IN (a.horse, b.horse)"
    )
    triples = triples.filter(predicate(*"abc"))

    sorted_picks = F.sort_array(F.array("a", "b", "c"))
    picks = F.struct(
        *(sorted_picks[index].alias(pick) for index, pick in enumerate("abc"))
    )
    original_order = F.array(*_get_pick_values("horse", *"abc")).alias("order")
    # The inline generator sorts the picks once. Plain columns would repeat the sort for each
    # reference in a filter.
    trios = triples.select(
        *_RACE_COLUMNS, "sanrenfuku", original_order, F.inline(F.array(picks))
    )
    # Deduplicate trios by keeping the matching permutation that sorts first by horse.
    matching_orders = (
        F.when(predicate(*order), F.array(*_get_pick_values("horse", *order)))
        for order in permutations("abc")
    )
    trios = trios.filter(F.col("order") == F.least(*matching_orders))
    return _build_ordered_tickets(triples, "sanrentan", "abc").union(
        _build_unordered_tickets(trios, "sanrenfuku", "abc")
    )


def _estimate_payout_rates(tickets: DataFrame, train_through: date) -> dict[str, float]:
    """Return each bet type's mean ``paid * market_chance`` over winning training-period tickets."""
    winning_tickets = tickets.filter(
        (F.col("race_date") <= train_through) & (F.col("paid") > 0)
    )
    payout_rate = F.avg(F.col("paid") * F.col("market_chance"))
    return dict(winning_tickets.groupBy("bet_type").agg(payout_rate).collect())
