"""Point-in-time history features per key. Only earlier race days are used, to prevent leakage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formbook.functions.columns import all_not_null, alias_columns, zero_if_null
from formbook.operators.crowding import (
    bounded_partition_count,
    repartition_bounded,
    is_hot_key,
    has_hot_keys,
    get_recorded_row_count,
    route_by_skew,
    with_skew_metadata,
)
from formbook.operators.groups import disable_broadcast
from formbook.schemas import HORSE
from formbook.storage.scratch import materialize

RECENT_DEPTH = 5
START_NUMBER = "_start_number"
# Starts whose numbers differ only in this many low bits are shuffled to the same partition.
_RUN_BITS = 8


@dataclass(frozen=True)
class History:
    """Specification of columns computed from a key's rows with a strictly earlier ``race_date``.

    Attributes:
        keys: Grouping columns. A row with a null key has no history.
        totals: Simple integer sums or counts by output name; 0 if there are no earlier rows.
        spans: Lookback window lengths in days. Each total is also computed over each window, as
            ``<name>_<days>``.
        last: Columns of the latest earlier row, returned in the struct ``last`` along with that
            row's ``race_date`` and ``race_id``.
        recent: Expressions by output name. Each produces an array of the latest ``RECENT_DEPTH``
            non-null values, newest first, or null if there are none.
        few_keys: Whether the keys have low, fixed cardinality, so that the history has only a few
            rows per calendar day and can be broadcast.

    Rows on the same day are ordered by ``race_id``.
    """

    keys: Sequence[str]
    totals: Mapping[str, Column] = field(default_factory=dict)
    spans: Sequence[int] = ()
    last: Sequence[str] = ()
    recent: Mapping[str, Column] = field(default_factory=dict)
    few_keys: bool = False

    def __or__(self, other: "History") -> "History":
        """Combine two histories with the same keys so that they are computed in one pass."""
        if list(self.keys) != list(other.keys):
            raise ValueError("only histories with the same keys can be combined")
        return History(
            self.keys,
            {**self.totals, **other.totals},
            list(dict.fromkeys([*self.spans, *other.spans])),
            list(dict.fromkeys([*self.last, *other.last])),
            {**self.recent, **other.recent},
            self.few_keys or other.few_keys,
        )

    @property
    def total_names(self) -> list[str]:
        """Names of the output columns that default to 0 instead of null when there is no history."""
        return [
            *self.totals,
            *(f"{name}_{days}" for name in self.totals for days in self.spans),
        ]

    @property
    def names(self) -> list[str]:
        """Names of all output columns."""
        return [*self.total_names, *(["last"] if self.last else []), *self.recent]

    def over_rows(self, rows: DataFrame) -> DataFrame:
        """Add the history columns using a window per key. Intended for keys with few rows."""
        recent = {
            name: _as_singleton_array(rows, value)
            for name, value in self.recent.items()
        }
        return self._looking_back(
            rows.withColumns(recent), self.totals, self._stamped(*self.last)
        )

    def by_day(self, rows: DataFrame) -> DataFrame:
        """Return one row per key and day in the input, with the history as of the start of that day.

        Rows are first aggregated by key and day, so each key's window partition is bounded by the
        number of calendar days, regardless of its row count.
        """
        daily_keys = [*self.keys, "race_date"]
        rows = rows.filter(all_not_null(*daily_keys))
        daily_aggs = dict(self.totals)
        if self.last:
            daily_aggs["last"] = F.max(self._stamped(*self.last))
        for name, value in self.recent.items():
            entry = F.when(value.isNotNull(), F.struct("race_id", value.alias("value")))
            recency_rank = F.row_number().over(
                Window.partitionBy(*daily_keys).orderBy(entry.desc())
            )
            rows = rows.withColumn(name, F.when(recency_rank <= RECENT_DEPTH, entry))
            daily_aggs[name] = F.when(
                F.count(name) > 0, F.sort_array(F.collect_list(name))["value"]
            )
            daily_aggs["race_id"] = F.max("race_id")
        daily_rows = rows.groupBy(*daily_keys).agg(*alias_columns(daily_aggs))
        sums = {name: F.sum(name) for name in self.totals}
        return self._looking_back(daily_rows, sums, F.col("last")).drop("race_id")

    def closing(self, rows: DataFrame, prior_state: DataFrame | None) -> DataFrame:
        """Return one row per key with the state needed to continue the history incrementally.

        ``prior_state`` is the closing state of all earlier rows. Spans are not supported.
        """
        if self.spans:
            raise ValueError("totals over spans of days can't be carried forward")
        rows = rows.filter(all_not_null(*self.keys, "race_date"))
        batch_aggs = dict(self.totals)
        merge_aggs = {name: F.sum(name) for name in self.totals}
        if self.last:
            batch_aggs["last"], merge_aggs["last"] = F.max(
                self._stamped(*self.last)
            ), F.max("last")
        states = rows.groupBy(*self.keys).agg(*alias_columns(batch_aggs))
        for name, value in self.recent.items():
            entry = self._stamped(value.alias("value"))
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(entry.desc())
            )
            latest = rows.filter(value.isNotNull()).withColumn("_newness", recency_rank)
            latest = latest.filter(F.col("_newness") <= RECENT_DEPTH)
            states = states.unionByName(
                latest.select(*self.keys, F.array(entry).alias(name)), True
            )
            newest_first = F.sort_array(F.flatten(F.collect_list(name)), asc=False)
            merge_aggs[name] = F.slice(newest_first, 1, RECENT_DEPTH)
        states = states if prior_state is None else states.unionByName(prior_state)
        return states.groupBy(*self.keys).agg(*alias_columns(merge_aggs))

    def continued(self, batch: DataFrame, prior_state: DataFrame) -> DataFrame:
        """Merge the :meth:`closing` state of all earlier rows into the batch's history columns."""
        state_struct = F.struct(*prior_state.drop(*self.keys).columns).alias("_opening")
        prior = F.col("_opening")
        columns = {
            name: F.col(name) + zero_if_null(prior[name]) for name in self.totals
        }
        if self.last:
            columns["last"] = F.coalesce("last", prior["last"])
        for name in self.recent:
            combined = F.flatten(F.array_compact(F.array(name, prior[name]["value"])))
            columns[name] = F.when(
                F.size(combined) > 0, F.slice(combined, 1, RECENT_DEPTH)
            )
        joined = batch.join(
            prior_state.select(*self.keys, state_struct), list(self.keys), "left"
        )
        return joined.withColumns(columns).drop("_opening")

    @staticmethod
    def _stamped(*columns: Column | str) -> Column:
        return F.struct("race_date", "race_id", *columns)

    def _looking_back(
        self, rows: DataFrame, totals: Mapping[str, Column], last_struct: Column
    ) -> DataFrame:
        rows = rows.withColumn("_day", F.unix_date("race_date"))
        day_window = Window.partitionBy(*self.keys).orderBy("_day")
        prior_days = day_window.rangeBetween(Window.unboundedPreceding, -1)
        columns = {name: total.over(prior_days) for name, total in totals.items()}
        for days in self.spans:
            # The difference of two running totals is far cheaper than a sliding frame.
            before_span = day_window.rangeBetween(Window.unboundedPreceding, -1 - days)
            for name, total in totals.items():
                columns[f"{name}_{days}"] = total.over(prior_days) - zero_if_null(
                    total.over(before_span)
                )
        if self.last:
            columns["last"] = F.max(last_struct).over(prior_days)
        for name in self.recent:
            rows = rows.withColumn(
                name, self._recent_so_far(name, rows.schema[name].nullable)
            )
            entry = F.when(F.col(name).isNotNull(), self._stamped(name))
            columns[name] = F.max(entry).over(prior_days)[name]

        has_keys = all_not_null(*self.keys)
        columns = {name: F.when(has_keys, column) for name, column in columns.items()}
        columns |= {name: zero_if_null(columns[name]) for name in self.total_names}
        return rows.withColumns(columns).drop("_day")

    def _recent_so_far(self, name: str, nullable: bool) -> Column:
        # Nulls sort first, so a short frame covers the latest non-null values. A non-nullable
        # column only needs chronological order, which lets both windows share one sort.
        has_value = F.col(name).isNotNull()
        order = [has_value, "_day", "race_id"] if nullable else ["_day", "race_id"]
        window = Window.partitionBy(*self.keys).orderBy(*order)
        values = F.flatten(
            F.collect_list(name).over(window.rowsBetween(1 - RECENT_DEPTH, 0))
        )
        return F.when(has_value, F.slice(F.reverse(values), 1, RECENT_DEPTH))


def _as_singleton_array(rows: DataFrame, value: Column) -> Column:
    """Wrap the value in a one-element array, preserving nulls and the column's nullability."""
    nullable = rows.select(value).schema[0].nullable
    return F.when(value.isNotNull(), F.array(value)) if nullable else F.array(value)


def with_history(rows: DataFrame, *histories: History) -> DataFrame:
    """Add histories for keys that have many rows each, such as sires and jockeys.

    Each history is computed per key and day and joined back, which partitions a key's rows by day.
    The input is scanned again for every history, so it should be materialized.
    """
    return _fill_null_totals(_with_days(rows, rows, histories), histories)


def materialize_with_start_numbers(starts: DataFrame) -> DataFrame:
    """Add ``START_NUMBER`` if missing, materializing it so that it is stable across retries."""
    if START_NUMBER in starts.columns:
        return starts
    return materialize(starts.withColumn(START_NUMBER, F.monotonically_increasing_id()))


def with_history_by_start(
    starts: DataFrame, *histories: History, also: Sequence[DataFrame] = ()
) -> DataFrame:
    """Like :func:`with_history`, but shuffle wide rows only once to join all histories.

    Each history shuffles only the start number and its input columns. Regular keys use a single
    window, while hot keys are partitioned by day. The tables in ``also`` must have at most one row
    per ``START_NUMBER``, and their columns are joined in the same shuffle.
    """
    materialized = materialize_with_start_numbers(starts)
    large_histories = {
        f"_key_{i}": spec for i, spec in enumerate(histories) if not spec.few_keys
    }
    # The hashes are only used for routing. Null keys skip both paths, so they must not count as hot.
    hashes = {
        key: F.when(all_not_null(*spec.keys), F.xxhash64(*spec.keys)).otherwise(
            F.col(START_NUMBER)
        )
        for key, spec in large_histories.items()
    }
    annotated = with_skew_metadata(materialized.withColumns(hashes), *hashes)
    feature_tables = []
    for key, history in large_histories.items():
        valid_rows = annotated.filter(all_not_null(*history.keys, "race_date"))
        is_hot = is_hot_key(annotated, key)
        columns = [START_NUMBER, *history.names]
        features = history.over_rows(valid_rows.filter(~is_hot)).select(columns)
        if has_hot_keys(annotated, key):
            features = features.union(
                with_history(valid_rows.filter(is_hot), history).select(columns)
            )
        feature_tables.append(features)
    row_count = max(
        (get_recorded_row_count(annotated, key) for key in large_histories), default=0
    )
    num_partitions = bounded_partition_count(materialized.sparkSession, row_count)
    joined = _join_preserving_locality(
        materialized, [*feature_tables, *also], num_partitions
    )
    joined = _with_days(
        joined, materialized, [history for history in histories if history.few_keys]
    )
    names = [name for history in histories for name in history.names]
    names += [name for table in also for name in table.columns if name != START_NUMBER]
    return _fill_null_totals(joined, histories).select(*starts.columns, *names)


def _join_preserving_locality(
    starts: DataFrame, feature_tables: Sequence[DataFrame], num_partitions: int
) -> DataFrame:
    """Left join each table on ``START_NUMBER``, keeping runs of consecutive starts in one partition.

    Adjacent rows are similar because they mostly belong to the same horse. Colocated, they compress
    far better than when hashed individually, in both shuffle and storage, and arrive nearly sorted.
    """

    def get_partition_id(id_col: str) -> Column:
        return F.pmod(F.hash(F.shiftright(id_col, _RUN_BITS)), F.lit(num_partitions))

    if not feature_tables:
        return starts
    joined = starts.repartitionById(num_partitions, get_partition_id(START_NUMBER))
    # Including the partition ID in the join keys tells Spark that both sides are co-partitioned.
    join_condition = (F.col(START_NUMBER) == F.col("_number")) & (
        get_partition_id(START_NUMBER) == get_partition_id("_number")
    )
    for table in feature_tables:
        table = table.withColumnRenamed(START_NUMBER, "_number")
        copartitioned = disable_broadcast(
            table.repartitionById(num_partitions, get_partition_id("_number"))
        )
        joined = joined.join(copartitioned, join_condition, "left").drop("_number")
    return joined


def _with_days(
    rows: DataFrame, source: DataFrame, histories: Sequence[History]
) -> DataFrame:
    for history in histories:
        daily = (
            F.broadcast(history.by_day(source))
            if history.few_keys
            else history.by_day(source)
        )
        rows = rows.join(daily, [*history.keys, "race_date"], "left")
    return rows


def _fill_null_totals(rows: DataFrame, histories: Sequence[History]) -> DataFrame:
    total_names = (name for history in histories for name in history.total_names)
    return rows.withColumns({name: zero_if_null(name) for name in total_names})


def with_career_history(rows: DataFrame, *histories: History) -> DataFrame:
    """Add histories whose keys include the horse ID, in one shuffle unless there are hot keys."""

    def add_windowed_histories(careers: DataFrame) -> DataFrame:
        careers = repartition_bounded(careers, HORSE)
        # Structs and arrays double a row's width, so the histories that add them come last.
        for history in sorted(
            histories, key=lambda spec: (bool(spec.last or spec.recent), len(spec.keys))
        ):
            careers = history.over_rows(careers)
        return careers

    return route_by_skew(
        rows, HORSE, add_windowed_histories, lambda df: with_history(df, *histories)
    )
