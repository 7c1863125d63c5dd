"""Jockey skill estimates that control for the quality of the horses ridden.

A ride's score is modelled as 0.5 plus a horse effect plus a jockey effect, fitted by ridge
regression. The horse effects have a closed form given the jockey effects and are eliminated. The
reduced system is solved by preconditioned conjugate gradients. Every vector is a DataFrame, and
only a few aggregates per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formbook.models.ratings import finishing_scores
from formbook.operators.groups import build_lookup_table, with_small_group_aggregates
from formbook.schemas import HORSE, JOCKEY
from formbook.storage.scratch import materialize, materialize_with_metrics

PAR_SCORE = 0.5
# Ridge penalty, equivalent to this many pseudo-observations at par for every horse and jockey.
PENALTY = 10.0
TOLERANCE = 1e-8
MAX_STEPS = 500


def jockey_effects(
    starts: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE
) -> DataFrame:
    """Compute each jockey's mean fraction of rivals beaten, raw and adjusted for horse quality.

    Every ``adjusted_score`` is within ``tolerance`` of the exact solution.
    """
    horse_jockey_pairs = (
        finishing_scores(starts, JOCKEY)
        .dropna(subset=JOCKEY)
        .groupBy(HORSE, JOCKEY)
        .agg(
            F.count("*").alias("rides"),
            F.sum(F.col("score") - PAR_SCORE).alias("above_par"),
        )
    )
    rides, share = F.col("rides"), F.col("share")
    pairs_with_totals = with_small_group_aggregates(
        horse_jockey_pairs,
        HORSE,
        horse_rides=F.sum(rides),
        horse_above_par=F.sum("above_par"),
    )
    weighted_pairs = materialize(
        pairs_with_totals.withColumn("share", rides / (F.col("horse_rides") + penalty))
    )
    equations = weighted_pairs.groupBy(JOCKEY).agg(
        F.sum(rides).alias("ride_count"),
        (PAR_SCORE + F.sum("above_par") / F.sum(rides)).alias("mean_score"),
        F.sum(F.col("above_par") - share * F.col("horse_above_par")).alias("residual"),
        (penalty + F.sum(rides * (1 - share))).alias("diagonal"),
        # The row's diagonal dominance margin, used to bound the error.
        (penalty * (1 + F.sum(share))).alias("dominance"),
    )
    return _solve_conjugate_gradient(
        materialize(equations), weighted_pairs, penalty, tolerance
    ).select(
        JOCKEY,
        "ride_count",
        "mean_score",
        (PAR_SCORE + F.col("effect")).alias("adjusted_score"),
    )


def _with_matrix_vector_product(
    state: DataFrame, weighted_pairs: DataFrame, penalty: float
) -> DataFrame:
    """Add ``product``, the system matrix times ``direction``, computed from per-horse sums."""
    horse_sums = build_lookup_table(
        weighted_pairs.join(state.select(JOCKEY, "direction"), JOCKEY),
        [HORSE],
        pushed=F.sum(F.col("rides") * F.col("direction")),
    )
    corrections = (
        weighted_pairs.join(horse_sums, HORSE)
        .groupBy(JOCKEY)
        .agg(F.sum(F.col("share") * F.col("pushed")).alias("absorbed"))
    )
    product = (F.col("ride_count") + penalty) * F.col("direction") - F.col("absorbed")
    return (
        state.join(corrections, JOCKEY).withColumn("product", product).drop("absorbed")
    )


def _solve_conjugate_gradient(
    equations: DataFrame, weighted_pairs: DataFrame, penalty: float, tolerance: float
) -> DataFrame:
    residual = F.col("residual")
    direction = F.col("direction")
    product = F.col("product")
    diagonal = F.col("diagonal")
    # These aggregates also give the next residual's norm, so each iteration needs only one pass.
    metric_exprs = {
        "error_bound": F.max(F.abs(residual) / F.col("dominance")),
        "norm": F.sum(residual * residual / diagonal),
        "curvature": F.sum(direction * product),
        "overlap": F.sum(residual * product / diagonal),
        "product_norm": F.sum(product * product / diagonal),
    }
    state = equations.withColumns(
        {"effect": F.lit(0.0), "direction": residual / diagonal}
    )
    for _ in range(MAX_STEPS):
        state, metrics = materialize_with_metrics(
            _with_matrix_vector_product(state, weighted_pairs, penalty), **metric_exprs
        )
        if (metrics["error_bound"] or 0.0) <= tolerance:
            return state
        step_size = metrics["norm"] / metrics["curvature"]
        next_norm = (
            metrics["norm"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["product_norm"]
        )
        next_residual = residual - step_size * product
        beta = max(next_norm, 0) / metrics["norm"]
        state = state.withColumns(
            {
                "effect": F.col("effect") + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal + beta * direction,
            }
        )
    raise ArithmeticError(f"the jockey effects did not converge in {MAX_STEPS} steps")
