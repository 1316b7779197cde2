"""Skew-aware running aggregates over ordered rows, parallelised even within a single key.

A window function processes all rows of a key in one task. A timeline range-partitions hot keys
into slices at sampled boundaries, applies the window within each slice, and merges in the value
carried over from earlier slices. Without hot keys, it uses a plain window function. In both cases
the input is read twice (once for sampling) and shuffled once, however many columns are added.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    last,
    lit,
    max_by,
    struct,
    when,
)

from shoptide.operators.skew import HotKeys, find_hot_keys
from shoptide.session import materialize

SLICE, IS_HOT = "_slice", "is_hot_key"
SAMPLES_PER_SLICE = 16


class _RunningAggregate(NamedTuple):
    """Functions to aggregate over a window, aggregate a whole slice, and merge a carry-over."""

    running: Callable[[Column], Column]
    whole: Callable[[Column], Column]
    continued: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered within each key. Each method adds one column."""

    sliced: DataFrame
    order: tuple[str, ...]
    hot: HotKeys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> "Timeline":
        """Partition ``df`` by ``keys`` and sort by the non-null integer columns in ``order``.

        Pass ``like`` to detect hot keys from a cheaper DataFrame with a similar key distribution.
        """
        hot_keys = find_hot_keys(df if like is None else like, keys)
        if hot_keys:
            # Store hot-key rows separately, since slice bounds and carry-overs read only those.
            df = materialize(df.withColumn(IS_HOT, hot_keys.is_hot), split_by=IS_HOT)
            df = _with_slice_index(
                df, hot_keys, order, _compute_slice_bounds(df, hot_keys, order)
            )
        return cls(df, tuple(order), hot_keys)

    @property
    def rows(self) -> DataFrame:
        """The rows with all columns added so far."""
        return self.sliced.drop(SLICE, IS_HOT)

    def running_sum(self, name: str, value: Column) -> "Timeline":
        """Add the running sum of ``value``, which must be non-null, including the current row."""
        agg = _RunningAggregate(
            F.sum, F.sum, lambda local, carry: local + coalesce(carry, lit(0))
        )
        return self._add(name, value, agg, Window.currentRow)

    def running_max(self, name: str, value: Column) -> "Timeline":
        """Add the running maximum of ``value``, including the current row."""
        return self._add(
            name, value, _RunningAggregate(F.max, F.max, greatest), Window.currentRow
        )

    def latest(self, name: str, value: Column) -> "Timeline":
        """Add the last non-null ``value`` up to and including the current row."""
        return self._add(name, value, self._last(), Window.currentRow)

    def previous(self, name: str, value: Column) -> "Timeline":
        """Add the last non-null ``value`` before the current row."""
        return self._add(name, value, self._last(), -1)

    def _last(self) -> _RunningAggregate:
        return _RunningAggregate(
            lambda value: last(value, ignorenulls=True),
            lambda value: max_by(value, when(value.isNotNull(), struct(*self.order))),
            coalesce,
        )

    def _add(
        self, name: str, value: Column, agg: _RunningAggregate, frame_end: int
    ) -> "Timeline":
        partition_cols = [*self.hot.keys, SLICE] if self.hot else self.hot.keys
        window_spec = Window.partitionBy(*partition_cols).orderBy(*self.order)
        local_value = agg.running(value).over(
            window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        df = self.sliced.withColumn(name, local_value)
        if self.hot:
            join_condition = [
                col(key).eqNullSafe(col("_at")[key]) for key in partition_cols
            ]
            df = (
                df.join(broadcast(self._handed_on(value, agg)), join_condition, "left")
                .withColumn(name, agg.continued(col(name), col("_handed")))
                .drop("_at", "_handed")
            )
        return replace(self, sliced=df)

    def _handed_on(self, value: Column, agg: _RunningAggregate) -> DataFrame:
        """Compute the carry-over for each hot-key slice: the aggregate of all preceding slices.

        The result has one row per slice, so it scales with cluster size rather than data volume.
        It is materialized eagerly so that chained aggregates do not blow up the query plan.
        """
        keys = self.hot.keys
        window_spec = Window.partitionBy(*keys).orderBy(SLICE)
        preceding_frame = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        return materialize(
            self.sliced.where(IS_HOT)
            .groupBy(*keys, SLICE)
            .agg(agg.whole(value).alias("_whole"))
            .select(
                struct(*keys, SLICE).alias("_at"),
                agg.running(col("_whole")).over(preceding_frame).alias("_handed"),
            )
        )


def _compute_slice_bounds(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str]
) -> pd.DataFrame:
    """Return sorted boundary lists, per ``_hash``, that split each hot key into even slices."""
    fraction = min(1.0, SAMPLES_PER_SLICE / hot_keys.slice_rows)
    expected_samples = int(sum(hot_keys.rows_by_hash.values()) * fraction)
    bound_cols = (col(name).alias(f"_cuts_{name}") for name in order)
    sample = (
        df.where(IS_HOT)
        .sample(fraction, seed=1)
        .select(hot_keys.hash.alias("_hash"), *bound_cols)
    )
    sample_pdf = (
        sample.limit(4 * expected_samples + SAMPLES_PER_SLICE).toArrow().to_pandas()
    )
    step = min(SAMPLES_PER_SLICE, hot_keys.slice_rows)
    return (
        sample_pdf.sort_values(sample.columns)[step::step]
        .groupby("_hash", as_index=False)
        .agg(list)
    )


def _with_slice_index(
    df: DataFrame, hot_keys: HotKeys, order: Sequence[str], bounds: pd.DataFrame
) -> DataFrame:
    """Add each row's slice index by binary search over its key's ``bounds``, or 0 if it has none.

    Each step is a separate projection so that the search uses codegen instead of being interpreted.
    """
    bound_fields = [(name, pa.list_(pa.int64())) for name in bounds.columns[1:]]
    table = pa.table(
        bounds.to_dict("list"), pa.schema([("_hash", pa.int64()), *bound_fields])
    )
    # Without keys the hash is a constant, so reference a column to keep this an equi-join.
    join_condition = when(col(order[0]).isNotNull(), hot_keys.hash) == col("_hash")
    df = df.join(
        broadcast(df.sparkSession.createDataFrame(table)), join_condition, "left"
    )
    df = df.withColumn(SLICE, lit(0))
    max_bound_count = max(map(len, bounds.iloc[:, 1]), default=1)
    for step in (2**level for level in reversed(range(max_bound_count.bit_length()))):
        at_or_after_bound = "true"
        for name in reversed(order):
            bound = f"get(`_cuts_{name}`, {SLICE} + {step - 1})"
            at_or_after_bound = (
                f"(`{name}` > {bound} OR `{name}` = {bound} AND {at_or_after_bound})"
            )
        df = df.withColumn(SLICE, expr(f"{SLICE} + if({at_or_after_bound}, {step}, 0)"))
    return df.drop(*table.column_names)
