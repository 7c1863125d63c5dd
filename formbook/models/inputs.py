"""Numeric model inputs derived from the feature table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.labels import on_firm_ground, on_wet_ground
from formbook.functions.pace import PATTERNS
from formbook.functions.returns import STAKE
from formbook.models.fitting import clamp

# Feature table columns, grouped by category.
FEATURE_GROUPS = {
    "odds": ("odds",),
    "sire": ("sire_roi",),
    "jockey": ("jockey_roi", "jockey_avg_win_odds"),
    "course": ("horse_roi",),
    "pace": ("prev_pattern", "pace_score"),
    "closing": ("last_closing_rank",),
    "wet": ("wet_aptitude",),
    "form": ("career_starts", "days_since_last", "last_finish", "avg_finish_5"),
}


def form_inputs() -> dict[str, Column]:
    """Return the input expressions that don't depend on betting on the current race.

    Missing features yield null. Returns and counts are long-tailed, so they are log-transformed.
    """
    ground_sign = F.when(on_wet_ground(), 1).when(on_firm_ground(), -1)
    inputs = {
        "log_sire_roi": F.log1p(F.col("sire_roi") / STAKE),
        "log_jockey_roi": F.log1p(F.col("jockey_roi") / STAKE),
        "log_jockey_win_odds": F.log1p("jockey_avg_win_odds"),
        "jockey_strike_rate": F.col("jockey_roi")
        / F.greatest("jockey_avg_win_odds", F.lit(1.0)),
        "log_horse_roi": F.log1p(F.col("horse_roi") / STAKE),
        "ground_aptitude": F.col("wet_aptitude") * ground_sign,
        "held_pace_score": clamp(F.col("pace_score"), -10.0, 10.0),
        "log_last_closing_rank": F.log("last_closing_rank"),
        "is_debut": F.col("career_starts") == 0,
        "log_career_starts": F.log1p("career_starts"),
        "log_rest_days": F.log("days_since_last"),
        "log_last_finish": F.log("last_finish"),
        "log_recent_finish": F.log("avg_finish_5"),
    }
    for index, pattern in enumerate(PATTERNS.values(), start=1):
        inputs[f"after_pattern_{index}"] = F.col("prev_pattern") == pattern
    return {name: expr.cast("double") for name, expr in inputs.items()}
