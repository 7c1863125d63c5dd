"""Finishing speed and aptitude for wet ground."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.functions.columns import alias_columns
from formbook.functions.keys import race_id
from formbook.functions.labels import on_firm_ground, on_wet_ground
from formbook.functions.parsing import parse_positive_int
from formbook.functions.returns import in_top_three, percent
from formbook.operators.groups import rank_from_counts, with_small_group_rank_counts
from formbook.schemas import HORSE, RACE_KEY, require_columns


def closing_time_rank(results: DataFrame) -> DataFrame:
    """Rank each result's time over the last 600 m within its race, fastest first.

    The rank is null for rows without a positive time or with an incomplete race key.
    """
    require_columns(results, (*RACE_KEY, HORSE, "kohan_3f"), "results")
    closing_times = results.select(
        race_id().alias("race_id"),
        HORSE,
        "kohan_3f",
        parse_positive_int("kohan_3f").alias("tenths"),
    )
    ranked = with_small_group_rank_counts(closing_times, "race_id", "tenths")
    return ranked.select(
        "race_id", HORSE, "kohan_3f", rank_from_counts().alias("closing_rank")
    )


def ground_totals() -> dict[str, Column]:
    """Return additive counts of starts and top-three finishes on firm and on wet ground."""
    return {
        "firm_count": F.count_if(on_firm_ground()),
        "firm_top3": F.count_if(on_firm_ground() & in_top_three()),
        "wet_count": F.count_if(on_wet_ground()),
        "wet_top3": F.count_if(on_wet_ground() & in_top_three()),
    }


def wet_aptitude() -> Column:
    """Return the wet minus the firm top-three percentage, from the :func:`ground_totals` columns."""
    return percent("wet_top3", "wet_count") - percent("firm_top3", "firm_count")


def wet_track_aptitude(starts: DataFrame) -> DataFrame:
    """Return each horse's firm and wet top-three rates; positive ``aptitude`` means better on wet."""
    totals = (
        starts.filter(F.col(HORSE).isNotNull())
        .groupBy(HORSE)
        .agg(*alias_columns(ground_totals()))
    )
    return totals.select(
        HORSE,
        "firm_count",
        "wet_count",
        percent("firm_top3", "firm_count").alias("firm_top3_rate"),
        percent("wet_top3", "wet_count").alias("wet_top3_rate"),
        wet_aptitude().alias("aptitude"),
    )
