"""Labels for race conditions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from formbook.functions.columns import ColumnOrName, as_column

# Surfaces: turf, dirt and anything else, such as jumps. Keyed by the track code's first character.
TURF = "芝"
DIRT = "ダート"
OTHER_SURFACE = "その他"
SURFACES = {"1": TURF, "2": DIRT}

# Going (track condition) by code: firm, slightly heavy, heavy, bad, and not recorded.
FIRM = "良"
SLIGHTLY_HEAVY = "稍重"
HEAVY = "重"
BAD = "不良"
GOING_UNSET = "未設定"
GOINGS = {"1": FIRM, "2": SLIGHTLY_HEAVY, "3": HEAVY, "4": BAD, "0": GOING_UNSET}
WET_GOINGS = (SLIGHTLY_HEAVY, HEAVY, BAD)

# The ten national courses by code. Regional and overseas courses have no label.
COURSES = {
    "01": "札幌",
    "02": "函館",
    "03": "福島",
    "04": "新潟",
    "05": "東京",
    "06": "中山",
    "07": "中京",
    "08": "京都",
    "09": "阪神",
    "10": "小倉",
}

# Sprint, middle and long distance bands, each with its inclusive upper bound in metres.
DISTANCE_BANDS = {"短距離": 1400, "中距離": 2000, "長距離": 10000}

# Placeholder in a grouping column for rollup rows that aggregate over all of its values.
ALL = "ALL"


def _decode(code: Column, labels: Mapping[str, str]) -> Column:
    return F.coalesce(*(F.when(code == key, label) for key, label in labels.items()))


def bucketize(value: ColumnOrName, upper_bounds: Mapping[str, float]) -> Column:
    """Return the first label whose upper bound is at least the value, or null if none matches."""
    value = as_column(value)
    return F.coalesce(
        *(F.when(value <= bound, label) for label, bound in upper_bounds.items())
    )


def track_type(track_code: ColumnOrName = "track_code") -> Column:
    """Map a track code to its surface label. The result is never null."""
    return F.coalesce(
        _decode(F.substring(track_code, 1, 1), SURFACES), F.lit(OTHER_SURFACE)
    )


def going_code() -> Column:
    """Select a raw race row's going code: the turf code for turf races, otherwise the dirt code."""
    is_turf = track_type() == TURF
    return F.when(is_turf, F.col("babajotai_code_shiba")).otherwise(
        F.col("babajotai_code_dirt")
    )


def track_condition(going: ColumnOrName = "baba_jotai") -> Column:
    """Map a going code to its label, or null for an unknown code."""
    return _decode(as_column(going), GOINGS)


def course_name(course_code: ColumnOrName = "keibajo_code") -> Column:
    """Map a national course code to its name, or null for any other code."""
    return _decode(as_column(course_code), COURSES)


def distance_category(metres: ColumnOrName = "distance") -> Column:
    """Return the distance band, or null for an out-of-range distance."""
    return F.when(as_column(metres) > 0, bucketize(metres, DISTANCE_BANDS))


def on_firm_ground() -> Column:
    """Check whether ``track_condition`` is firm."""
    return F.col("track_condition") == FIRM


def on_wet_ground() -> Column:
    """Check whether ``track_condition`` indicates a wet track."""
    return F.col("track_condition").isin(*WET_GOINGS)
