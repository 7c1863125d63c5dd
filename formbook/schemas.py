"""Column names and explicit schemas for the source tables.

The source database stores all values as text and has no key constraints, so every column is nullable
and rows may be duplicated. Codes are read as strings to preserve leading zeros.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

YEAR = "kaisai_nen"
MONTH_DAY = "kaisai_tsukihi"
COURSE = "keibajo_code"
RACE_KEY = (YEAR, MONTH_DAY, COURSE, "race_bango")
HORSE = "ketto_toroku_bango"
JOCKEY = "kishu_code"
JOCKEY_NAME = "kishumei_ryakusho"
TRAINER = "chokyoshi_code"
TRAINER_NAME = "chokyoshimei_ryakusho"
START_KEY = ("race_id", HORSE)

RACE_COLUMNS = (
    *RACE_KEY,
    "kyori",
    "track_code",
    "tenko_code",
    "babajotai_code_shiba",
    "babajotai_code_dirt",
    "shusso_tosu",
    "grade_code",
    "juryo_shubetsu_code",
)

RESULT_COLUMNS = (
    *RACE_KEY,
    HORSE,
    "bamei",
    "wakuban",
    "umaban",
    "barei",
    "seibetsu_code",
    "bataiju",
    "zogen_fugo",
    "zogen_sa",
    JOCKEY,
    JOCKEY_NAME,
    TRAINER,
    TRAINER_NAME,
    "kakutei_chakujun",
    "soha_time",
    "kohan_3f",
    "tansho_odds",
    "tansho_ninkijun",
    "corner_01_tsuka_juni",
    "corner_02_tsuka_juni",
    "corner_03_tsuka_juni",
    "corner_04_tsuka_juni",
)

PEDIGREE_COLUMNS = (
    HORSE,
    "bamei",
    "seinengappi",
    "seibetsu_code",
    "ketto_joho_01a",
    "ketto_joho_01b",
    "ketto_joho_02a",
    "ketto_joho_02b",
    "ketto_joho_03a",
    "ketto_joho_03b",
)

# Number of payout slots per bet type, in column order: win, place, bracket quinella, quinella,
# quinella place, exacta, trio and trifecta.
PAYOUT_SLOTS = {
    "tansho": 3,
    "fukusho": 5,
    "wakuren": 3,
    "umaren": 3,
    "wide": 7,
    "umatan": 3,
    "sanrenfuku": 3,
    "sanrentan": 3,
}

# Maps each amount column in the payouts table to its bet type and slot.
PAYOUT_AMOUNTS = {
    f"haraimodoshi_{bet_type}_{slot}": (bet_type, slot)
    for bet_type, slot_count in PAYOUT_SLOTS.items()
    for slot in range(1, slot_count + 1)
}

# The change_kind value that deletes a start; every other value is an upsert.
DELETE = "D"


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


SCHEMAS = {
    "races": StructType(_string_fields(*RACE_COLUMNS)),
    "results": StructType(_string_fields(*RESULT_COLUMNS)),
    "pedigree": StructType(_string_fields(*PEDIGREE_COLUMNS)),
    "payouts": StructType(_string_fields(*RACE_KEY, *PAYOUT_AMOUNTS)),
    "result_updates": StructType(
        [
            StructField("update_id", LongType()),
            StructField("issued_at", TimestampType()),
            StructField("received_at", TimestampType()),
            *_string_fields("change_kind", *RESULT_COLUMNS, "remarks"),
        ]
    ),
    "odds_ticks": StructType(
        [
            StructField("tick_id", LongType()),
            StructField("quoted_at", TimestampType()),
            StructField("received_at", TimestampType()),
            *_string_fields(*RACE_KEY, "umaban", "tansho_odds"),
        ]
    ),
}


class MissingColumnsError(ValueError):
    """Raised when an input DataFrame is missing required columns."""


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise ``MissingColumnsError`` listing any of ``columns`` that are missing from ``df``."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(
            f"missing columns in {table_name}: {', '.join(missing)}"
        )
