"""Multi-generation pedigree features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.features.cleaning import get_parentage
from formbook.functions import returns
from formbook.functions.columns import all_not_null, alias_columns
from formbook.operators.lineage import descendant_totals
from formbook.schemas import HORSE
from formbook.storage.scratch import materialize

PEDIGREE_GENERATIONS = 5
_SIDES = ("sire", "dam")


def sire_line_roi(starts: DataFrame, pedigree: DataFrame) -> DataFrame:
    """Compute the size, depth and ROI of each stallion's full sire line, excluding his own starts."""
    totals = returns.bet_totals()
    careers = starts.groupBy(HORSE).agg(*alias_columns(totals))
    horses = get_parentage(pedigree).join(careers, HORSE, "left")
    nodes = horses.select(
        F.col(HORSE).alias("node"), F.col("sire_id").alias("parent"), *totals
    )
    return descendant_totals(nodes, list(totals)).select(
        F.col("node").alias("ancestor_id"),
        "descendant_count",
        "generations",
        "race_count",
        "win_count",
        returns.roi().alias("roi"),
    )


def inbreeding_crosses(
    pedigree: DataFrame, generations: int = PEDIGREE_GENERATIONS
) -> DataFrame:
    """Return one row per horse and ancestor that appears on both its sire's and its dam's side.

    Each row has the ancestor's nearest generation (parent = 1) and occurrence count for each side.
    A side is an array of at most ``2**generations - 1`` entries, so the two are intersected within
    the horse's row, and the deeper generations are built for parents only.
    """
    horses = materialize(get_parentage(pedigree).select(HORSE, "sire_id", "dam_id"))
    parent_ids = horses.select(
        F.explode(F.array("sire_id", "dam_id")).alias(HORSE)
    ).distinct()
    parents = materialize(horses.join(parent_ids, HORSE, "left_semi"))

    ancestry = None
    for _ in range(generations - 1):
        ancestors = F.concat("sire_side", "dam_side").alias("ancestors")
        ancestry = materialize(
            _with_parent_lineages(parents, ancestry).select(HORSE, ancestors)
        )

    lineages = _with_parent_lineages(
        horses.filter(all_not_null("sire_id", "dam_id")), ancestry
    )
    common_ancestors = F.array_intersect("sire_side.id", "dam_side.id")
    crosses = lineages.withColumn("ancestor_id", F.explode(common_ancestors))

    def find_occurrences(side: str) -> Column:
        return F.filter(
            f"{side}_side", lambda entry: entry["id"] == F.col("ancestor_id")
        )

    return crosses.select(
        HORSE,
        "ancestor_id",
        *(
            F.array_min(find_occurrences(s)["generation"]).alias(f"{s}_generation")
            for s in _SIDES
        ),
        *(F.size(find_occurrences(s)).cast("long").alias(f"{s}_paths") for s in _SIDES),
    )


def _increment_generation(entry: Column) -> Column:
    return entry.withField("generation", entry["generation"] + 1)


def _with_parent_lineages(horses: DataFrame, ancestry: DataFrame | None) -> DataFrame:
    """Add ``sire_side`` and ``dam_side``: each parent followed by its ``ancestors``, if given."""
    for side in _SIDES:
        parent_id = f"{side}_id"
        parent = F.struct(F.col(parent_id).alias("id"), F.lit(1).alias("generation"))
        entries = F.array_compact(F.array(F.when(F.col(parent_id).isNotNull(), parent)))
        if ancestry is not None:
            horses = horses.join(
                ancestry.withColumnRenamed(HORSE, parent_id), parent_id, "left"
            )
            parent_ancestors = F.transform("ancestors", _increment_generation)
            entries = F.coalesce(F.concat(entries, parent_ancestors), entries)
        horses = horses.withColumn(f"{side}_side", entries).drop("ancestors")
    return horses
