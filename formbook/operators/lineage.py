"""Aggregate over descendants in a graph that has at most one parent per node and may have cycles.

A transitive closure would multiply the table size by the lineage depth. Instead, totals are
propagated upwards by pointer doubling: after ``k`` iterations a node holds the totals of all nodes
fewer than ``2**k`` steps below it and points to its ancestor ``2**k`` steps up. This keeps one row
per node, and the number of iterations is logarithmic in the depth.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import zero_if_null
from formbook.operators.groups import build_lookup_table
from formbook.storage.scratch import materialize, materialize_with_metrics


def descendant_totals(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row of descendant totals per ``node`` that has descendants.

    ``nodes`` has one row per ``node``, with a nullable ``parent`` and additive integer
    ``measures``; a parent does not need its own row. The result has ``descendant_count``,
    ``generations`` (the maximum descendant depth) and each measure summed over the descendants.
    In a cycle, a node is not its own descendant, and each descendant is counted once.
    """
    measures = ["descendant_count", *measures]
    nodes = materialize(_with_parent_rows(nodes, measures))
    propagated, has_cycles = _propagate_to_ancestors(nodes, measures)
    inclusive_totals = propagated.filter(~F.col("reached")).select(
        "node", "generations", *measures
    )
    if has_cycles:
        inclusive_totals = inclusive_totals.unionByName(
            _compute_cycle_totals(nodes, propagated, measures)
        )

    own_measures = nodes.select("node", F.struct(*measures).alias("own"))
    exclusive_totals = (
        (F.col(name) - F.col("own")[name]).alias(name) for name in measures
    )
    ancestors = inclusive_totals.filter(F.col("descendant_count") > 1)
    return ancestors.join(own_measures, "node").select(
        "node", "generations", *exclusive_totals
    )


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [zero_if_null(F.sum(name)).alias(name) for name in measures]


def _with_parent_rows(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    parents = nodes.select(F.col("parent").alias("node")).dropna()
    return (
        nodes.unionByName(parents, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.max("parent").alias("parent"), *_sum_measures(measures[1:]))
        .withColumn("descendant_count", F.lit(1).cast("long"))
    )


def _propagate_to_ancestors(
    nodes: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Run pointer doubling until only cycle nodes receive totals and all cycles are fully traversed.

    Return the final state and whether the graph has cycles. ``reached`` marks the nodes that
    received totals in the last iteration. ``least`` holds the minimum ID on a node's ancestor path
    and the distance to it; for a cycle node, these identify the cycle and its position in it.
    """
    state = nodes.select(
        "node",
        F.col("parent").alias("jump"),
        F.struct(F.col("node").alias("id"), F.lit(0).alias("steps")).alias("least"),
        F.lit(0).alias("generations"),
        *measures,
    )
    stride, prev_reached_count = 1, None
    while True:
        state, metrics = materialize_with_metrics(
            _run_doubling_step(state, stride, measures),
            reached=F.count_if("reached"),
            unsettled=F.count_if(F.col("reached") & ~F.col("circled")),
        )
        # Once the reached count stops decreasing, the reached nodes are exactly the cycle nodes.
        if not metrics["reached"] or (
            metrics["reached"] == prev_reached_count and not metrics["unsettled"]
        ):
            return state, bool(metrics["reached"])
        stride = stride * 2
        prev_reached_count = metrics["reached"]


def _run_doubling_step(
    state: DataFrame, stride: int, measures: Sequence[str]
) -> DataFrame:
    jump_targets = state.select(
        F.col("node").alias("jump"),
        F.col("jump").alias("onward"),
        F.col("least").alias("beyond"),
    )
    ancestor_min = F.col("beyond").withField("steps", F.col("beyond.steps") + stride)
    joined = state.filter(F.col("jump").isNotNull()).join(jump_targets, "jump")
    advanced_nodes = joined.select(
        "node",
        F.col("onward").alias("jump"),
        F.least("least", ancestor_min).alias("least"),
        (F.col("least.id") == F.col("beyond.id")).alias("circled"),
        "generations",
        *measures,
    )
    inactive_nodes = state.filter(F.col("jump").isNull()).select(
        "node", "least", "generations", *measures
    )
    contributions = state.filter(F.col("jump").isNotNull()).select(
        F.col("jump").alias("node"),
        F.lit(True).alias("reached"),
        (F.col("generations") + stride).alias("generations"),
        *measures,
    )
    return (
        advanced_nodes.unionByName(inactive_nodes, allowMissingColumns=True)
        .unionByName(contributions, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("jump", "least", "circled", "generations")
            ),
            (F.count("reached") > 0).alias("reached"),
            *_sum_measures(measures),
        )
    )


def _compute_cycle_totals(
    nodes: DataFrame, propagated: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Recompute inclusive totals for cycle nodes, where pointer doubling overcounts descendants."""
    cycle_nodes = propagated.filter("reached").select(
        "node", F.col("least.id").alias("loop"), F.col("least.steps").alias("place")
    )
    own_measures = nodes.select("node", F.lit(0).alias("generations"), *measures)
    subtrees = (
        propagated.filter(~F.col("reached"))
        .join(nodes.select("node", "parent"), "node")
        .select("parent", F.col("generations") + 1, *measures)
    )
    trees = (
        own_measures.union(subtrees)
        .join(cycle_nodes, "node")
        .groupBy("loop", "place", "node")
        .agg(F.max("generations").alias("height"), *_sum_measures(measures))
    )
    # Split long cycles into segments, carrying forward the maximum depth of preceding segments.
    depth = F.col("height") + F.col("place")
    trees = materialize(
        trees.withColumns({"depth": depth, "stretch": F.floor(F.sqrt("place"))})
    )
    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    prior_segments_max = F.max(F.max("depth")).over(
        preceding.partitionBy("loop").orderBy("stretch")
    )
    segments = trees.groupBy("loop", "stretch").agg(prior_segments_max.alias("across"))
    in_segment_max = F.max("depth").over(
        preceding.partitionBy("loop", "stretch").orderBy("place")
    )
    node_depths = (
        trees.drop(*measures)
        .join(segments, ["loop", "stretch"])
        .withColumn("within", in_segment_max)
    )

    totals = {name: F.sum(name) for name in measures}
    cycles = build_lookup_table(
        trees, ["loop"], lap=F.count("*"), deepest=F.max("depth"), **totals
    )
    # Positions decrease by one per step up, so lower positions wrap around by the cycle length.
    wrapped_depth = F.greatest("across", "within") + F.col("lap")
    generations = (F.greatest("deepest", wrapped_depth) - F.col("place")).cast("int")
    return node_depths.join(cycles, "loop").select(
        "node", generations.alias("generations"), *measures
    )
