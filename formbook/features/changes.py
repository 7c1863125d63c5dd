"""Apply the change data capture (CDC) feed to results.

A message either upserts a start's full row or deletes the start. Only the latest message per start
is applied, ordered by ``issued_at`` and then ``update_id``, so out-of-order and duplicate
deliveries don't affect the result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formbook.operators.groups import build_lookup_table, split_by_key_bitmap
from formbook.schemas import DELETE, HORSE, RACE_KEY, RESULT_COLUMNS, require_columns

RAW_START_KEY = [*RACE_KEY, HORSE]
MESSAGE_HEADER = ("issued_at", "update_id", "change_kind")


def message_struct(*value_columns: str) -> Column:
    """Build a struct of the message header and the given columns that sorts from earliest to latest."""
    return F.struct(*MESSAGE_HEADER, *value_columns)


def get_latest_messages(updates: DataFrame) -> DataFrame:
    """Return the header and result columns of the latest message for each start in ``updates``."""
    require_columns(updates, (*MESSAGE_HEADER, *RESULT_COLUMNS), "result updates")
    value_columns = [name for name in RESULT_COLUMNS if name not in RAW_START_KEY]
    latest_messages = build_lookup_table(
        updates, RAW_START_KEY, latest=F.max(message_struct(*value_columns))
    )
    return latest_messages.select(*RAW_START_KEY, "latest.*")


def upsert_messages(results: DataFrame, latest_messages: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_messages` into results, keeping deletes as tombstones."""
    candidate_rows, unmatched_rows = split_by_key_bitmap(
        results, latest_messages, RACE_KEY
    )
    unchanged_rows = candidate_rows.join(
        latest_messages.select(RAW_START_KEY), RAW_START_KEY, "left_anti"
    )
    return unchanged_rows.unionByName(unmatched_rows).unionByName(
        latest_messages, allowMissingColumns=True
    )


def drop_deleted_rows(merged: DataFrame) -> DataFrame:
    """Drop the tombstones left by :func:`upsert_messages` and select the result columns."""
    return merged.filter(~F.col("change_kind").eqNullSafe(DELETE)).select(
        *RESULT_COLUMNS
    )


def apply_updates(results: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the results with all upserts and deletes applied."""
    return drop_deleted_rows(upsert_messages(results, get_latest_messages(updates)))
