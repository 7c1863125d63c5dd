"""Each horse's prior head-to-head record against the other horses in its race."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import zero_if_null
from formbook.operators.crowding import route_by_skew
from formbook.operators.groups import (
    in_tile_pairs,
    build_lookup_table,
    tile_join,
    with_small_group_aggregates,
)
from formbook.operators.history import History, with_history
from formbook.schemas import HORSE, START_KEY
from formbook.storage.scratch import materialize, materialize_with_metrics

# Larger than any real field. This threshold only selects the join strategy; results are unaffected.
MAX_REGULAR_FIELD_SIZE = 40
_FIELDS_PER_TILE = 4


def rival_record_before_race(
    starts: DataFrame, ordinary_field: int = MAX_REGULAR_FIELD_SIZE
) -> DataFrame:
    """Return each clean start with its prior matchup counts against the other horses in its race.

    A prior matchup is a rival and a race on an earlier day in which both horses finished.
    ``rivals_met`` counts rivals with at least one; the other three columns count the matchups in
    which the horse finished ahead, behind or tied.

    Races with at most ``ordinary_field`` runners use a plain self-join. In larger races, the cost
    per start is proportional to the smaller of the field size and the horse's career start count.
    """
    starts_with_size = with_small_group_aggregates(
        starts.select(*START_KEY, "race_date", "finish"),
        "race_id",
        runners=F.count("*"),
    )
    is_oversized = F.col("runners") > ordinary_field
    all_starts, metrics = materialize_with_metrics(
        starts_with_size, oversized=F.count_if(is_oversized)
    )

    regular_starts = all_starts.filter(~is_oversized)
    matchups = _build_matchups(
        regular_starts.join(_rename_as_rivals(regular_starts), "race_id")
    )
    if metrics["oversized"]:
        matchups = matchups.union(
            _find_oversized_field_matchups(all_starts, ordinary_field)
        )

    margin = F.col("margin")
    outcome_counts = {
        "ahead_count": F.count_if(margin > 0),
        "behind_count": F.count_if(margin < 0),
        "level_count": F.count_if(margin == 0),
    }
    # A pair's matchups are bounded by the first horse's starts, so checking horse skew is enough.
    pair_history = History([HORSE, "rival"], outcome_counts)
    pair_records = route_by_skew(
        matchups,
        HORSE,
        ordinary=pair_history.over_rows,
        crowded=lambda skewed_df: with_history(skewed_df, pair_history),
    )
    rematches = pair_records.filter(F.greatest(*outcome_counts) > 0)

    aggregates = {
        "rivals_met": F.count("*"),
        **{name: F.sum(name) for name in outcome_counts},
    }
    totals = build_lookup_table(_symmetrize_records(rematches), START_KEY, **aggregates)
    return all_starts.join(totals, list(START_KEY), "left").select(
        *START_KEY, *(zero_if_null(name).alias(name) for name in aggregates)
    )


def _find_oversized_field_matchups(starts: DataFrame, ordinary_field: int) -> DataFrame:
    """Find candidate matchups in oversized fields, using tiled joins to spread work across tasks.

    A frequent horse, one with more starts than its race has runners, is paired with the whole
    field. Any two other horses are paired only if they share another race.
    """
    rows_per_tile = _FIELDS_PER_TILE * ordinary_field
    career_counts = build_lookup_table(starts, [HORSE], career=F.count("*"))
    oversized_starts = starts.filter(F.col("runners") > ordinary_field).join(
        career_counts, HORSE
    )
    oversized_starts = materialize(oversized_starts)
    is_frequent = F.col("career") > F.col("runners")

    num_tiles = F.ceil(F.col("runners") / rows_per_tile)
    replicated = oversized_starts.filter(is_frequent).withColumn(
        "tile", F.explode(F.sequence(F.lit(0), num_tiles - 1))
    )
    salted = oversized_starts.withColumn("tile", F.pmod(F.xxhash64(HORSE), num_tiles))
    frequent_horse_matchups = (
        _build_matchups(left.join(_rename_as_rivals(right), ["race_id", "tile"]))
        for left, right in ((replicated, salted), (salted, replicated))
    )

    join_keys = ["race_id", "other_race"]
    other_races = starts.select(HORSE, F.col("race_id").alias("other_race"))
    race_pairs = (
        oversized_starts.filter(~is_frequent)
        .join(other_races, HORSE)
        .filter("other_race != race_id")
    )
    tiled = in_tile_pairs(race_pairs, join_keys, HORSE, rows_per_tile)
    shared_race_matchups = _build_matchups(
        tile_join(tiled, _rename_as_rivals(tiled), join_keys)
    )
    return reduce(
        DataFrame.union, frequent_horse_matchups, shared_race_matchups
    ).distinct()


def _symmetrize_records(pair_records: DataFrame) -> DataFrame:
    """Emit one row per horse in each pair, swapping the ahead and behind counts for the rival."""
    horse_record = F.struct(HORSE, "ahead_count", "behind_count")
    rival_record = F.struct(
        F.col("rival").alias(HORSE),
        F.col("behind_count").alias("ahead_count"),
        F.col("ahead_count").alias("behind_count"),
    )
    return pair_records.select(
        "race_id", F.inline(F.array(horse_record, rival_record)), "level_count"
    )


def _rename_as_rivals(starts: DataFrame) -> DataFrame:
    renamed = starts.withColumnsRenamed({HORSE: "rival", "finish": "rival_finish"})
    return renamed.drop("race_date", "runners", "career")


def _build_matchups(pairs: DataFrame) -> DataFrame:
    """Keep pairs with the smaller horse ID first and add its ``margin`` over the rival in places."""
    margin = (F.col("rival_finish") - F.col("finish")).alias("margin")
    canonical_pairs = pairs.filter(F.col(HORSE) < F.col("rival"))
    return canonical_pairs.select("race_id", "race_date", HORSE, "rival", margin)
