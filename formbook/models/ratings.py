"""Elo ratings, which account for opponent strength so that form is comparable across races.

Ratings are updated once per calendar quarter. Quarters must be processed sequentially, but the
races within a quarter are independent and are processed in parallel.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import zero_if_null
from formbook.operators.groups import (
    build_lookup_table,
    disable_broadcast,
    with_small_group_rank_counts,
    with_small_group_aggregates,
)
from formbook.schemas import HORSE, START_KEY
from formbook.storage.scratch import create_scratch_folder
from formbook.storage.tables import StoredTable

INITIAL_RATING = 1500.0
# Maximum rating change from a single race.
K_FACTOR = 32
# The rating gap at which the better horse is expected to finish ahead ten times as often as behind.
ELO_SCALE = 400
# Larger than any real field. Only selects the algorithm used to sum a race's expected scores.
MAX_PAIRWISE_FIELD_SIZE = 64

# With rating bands of this width, this many series terms are accurate to double precision.
_BAND_WIDTH = 25
_SERIES_TERMS = 15

_RATINGS_SCHEMA = (
    f"{HORSE} string, race_count bigint, rating_before double, rating_after double, "
    "last_quarter date, quarter_start date"
)


def finishing_scores(starts: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute ``score``, the fraction of other finishers beaten, counting a dead heat as half.

    ``finishers`` is the race's finisher count. Races with a single finisher are excluded.
    """
    finishers = starts.select(*START_KEY, "finish", *extra_cols).dropna(subset="finish")
    counted_df = with_small_group_aggregates(
        finishers, "race_id", finishers=F.count("*")
    )
    losses = F.col("below") + (F.col("ties") - 1) / 2
    score = 1 - F.try_divide(losses, F.col("finishers") - 1)
    ranked_df = with_small_group_rank_counts(counted_df, "race_id", "finish").filter(
        F.col("finishers") >= 2
    )
    return ranked_df.select(*START_KEY, *extra_cols, "finishers", score.alias("score"))


def horse_ratings(
    starts: DataFrame, max_pairwise_field_size: int = MAX_PAIRWISE_FIELD_SIZE
) -> DataFrame:
    """Return ratings per horse and quarter in which it finished a race with other finishers."""
    spark = starts.sparkSession
    scratch_dir = create_scratch_folder(spark)
    starts_with_quarter = starts.withColumn("quarter", F.trunc("race_date", "quarter"))
    scored_df = finishing_scores(starts_with_quarter, "quarter")
    size_class = F.when(
        F.col("finishers") <= max_pairwise_field_size, "ordinary"
    ).otherwise("oversized")
    runs_table = StoredTable(
        spark,
        f"{scratch_dir}/runs",
        F.concat_ws("_", "quarter", size_class),
        few_files=True,
    )
    runs_table.replace(
        with_small_group_aggregates(scored_df, HORSE, last_quarter=F.max("quarter"))
    )

    expected_score_fns = {
        "ordinary": _with_expected_score_pairwise,
        "oversized": _with_expected_score_banded,
    }
    reader = spark.read.schema(_RATINGS_SCHEMA)
    ratings = spark.createDataFrame([], _RATINGS_SCHEMA).limit(0)
    for quarter in sorted(
        {partition_value.partition("_")[0] for partition_value in runs_table.parts}
    ):
        expected_dfs = [
            with_expected_score(
                _with_rating(runs_table.read([f"{quarter}_{size}"]), ratings)
            )
            for size, with_expected_score in expected_score_fns.items()
            if f"{quarter}_{size}" in runs_table.parts
        ]
        updated_ratings = _update_quarter_ratings(
            reduce(DataFrame.unionByName, expected_dfs), ratings, quarter
        )
        updated_ratings.write.parquet(f"{scratch_dir}/ratings/quarter_start={quarter}")
        ratings = reader.parquet(f"{scratch_dir}/ratings/quarter_start={quarter}")

    all_ratings = (
        reader.parquet(f"{scratch_dir}/ratings") if runs_table.parts else ratings
    )
    return all_ratings.filter(F.col("race_count") > 0).select(
        HORSE, "quarter_start", "race_count", "rating_before", "rating_after"
    )


def _with_rating(runs: DataFrame, ratings: DataFrame) -> DataFrame:
    current_ratings = ratings.select(HORSE, F.col("rating_after").alias("rating"))
    return runs.join(disable_broadcast(current_ratings), HORSE, "left").fillna(
        {"rating": INITIAL_RATING}
    )


def _win_probability(opponent_rating: Column) -> Column:
    return 1 / (1 + F.pow(10.0, (opponent_rating - F.col("rating")) / ELO_SCALE))


def _with_expected_score_pairwise(rated: DataFrame) -> DataFrame:
    """Add ``expected``: a horse's win probabilities summed over its field, including itself."""
    field_ratings = F.collect_list("rating").over(Window.partitionBy("race_id"))
    expected = F.aggregate(
        field_ratings, F.lit(0.0), lambda acc, rating: acc + _win_probability(rating)
    )
    return rated.withColumn("expected", expected)


def _with_expected_score_banded(rated: DataFrame) -> DataFrame:
    """Add the same ``expected`` sum as the pairwise method, in time linear in the field size.

    Given win probability ``p`` against the centre of a rating band, the probability against an
    opponent stronger than the centre by a fraction ``e`` is ``p / (1 + (1 - p) * e)``. This is a
    geometric series in ``e``, so each band only needs the power sums of its members' ``e``.
    """
    centre = F.rint(F.col("rating") / _BAND_WIDTH) * _BAND_WIDTH
    excess = F.pow(10.0, (F.col("rating") - centre) / ELO_SCALE) - 1
    power_sums = (
        F.sum(F.pow("excess", power)) for power in reversed(range(_SERIES_TERMS))
    )
    bands = (
        rated.withColumns({"centre": centre, "excess": excess})
        .groupBy("race_id", "centre")
        .agg(F.array(*power_sums).alias("sums"))
    )
    bands_by_race = build_lookup_table(
        bands, ["race_id"], bands=F.collect_list(F.struct("centre", "sums"))
    )

    def add_band(total: Column, band: Column) -> Column:
        probability = _win_probability(band["centre"])
        ratio = probability - 1
        series = F.aggregate(
            band["sums"], F.lit(0.0), lambda acc, term: term + ratio * acc
        )
        return total + probability * series

    expected = F.aggregate("bands", F.lit(0.0), add_band)
    return (
        rated.join(bands_by_race, "race_id")
        .withColumn("expected", expected)
        .drop("bands")
    )


def _update_quarter_ratings(
    expected_df: DataFrame, ratings: DataFrame, quarter: str
) -> DataFrame:
    """Return end-of-quarter ratings for horses that run in this quarter or a later one."""
    expected_score = (F.col("expected") - 0.5) / (F.col("finishers") - 1)
    rating_delta = K_FACTOR * (F.col("score") - expected_score)
    active_ratings = ratings.filter(F.col("last_quarter") > date.fromisoformat(quarter))
    return (
        expected_df.select(HORSE, "last_quarter", "rating", rating_delta.alias("gain"))
        .union(
            active_ratings.select(HORSE, "last_quarter", "rating_after", F.lit(None))
        )
        .groupBy(HORSE, "last_quarter")
        .agg(
            F.count("gain").alias("race_count"),
            F.max("rating").alias("rating_before"),
            (F.max("rating") + zero_if_null(F.sum("gain"))).alias("rating_after"),
        )
    )
