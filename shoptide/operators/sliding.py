"""Sliding window aggregations whose cost does not grow with the number of windows per row.

A one-hour window with a five-second slide assigns each row to 720 windows. To avoid that fan-out,
rows are pre-aggregated into *spans*: ``(keys, first_end, stop_end, measures)``, where the measures
apply to every window with ``first_end <= window_end < stop_end``. Overlapping spans are combined
with a running sum, and only the result is exploded to one row per window.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    stack,
    try_divide,
    when,
)

from shoptide.functions.time import window_end


@dataclass(frozen=True)
class SlidingWindows:
    """The windows ``[end - size, end)`` for every ``end`` that is a multiple of ``slide``."""

    size: int
    slide: int

    def __post_init__(self):
        if not 0 < self.slide <= self.size:
            raise ValueError(f"A window needs 0 < slide <= size, got {self}.")

    @property
    def pane(self) -> int:
        """The pane size: the longest time step within which all rows share the same windows."""
        return math.gcd(self.size, self.slide)

    def block_end(self, end: Column | str) -> Column:
        """Bucket window ends into blocks, sized so that a span overlaps at most two."""
        return window_end(end, math.ceil(self.size / self.slide) * self.slide)

    def span(self, time: Column | str = "epoch_s") -> list[Column]:
        """Return ``first_end`` and ``stop_end`` for the windows that contain ``time``."""
        time = col(time) if isinstance(time, str) else time
        return [
            window_end(time, self.slide).alias("first_end"),
            window_end(time + self.size, self.slide).alias("stop_end"),
        ]


def count_spans(
    df: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Count rows as ``cnt``, grouped by key and the span of their ``epoch_s``."""
    return df.groupBy(*keys, *windows.span()).agg(count("*").alias("cnt"))


def add_up_spans(
    spans: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    also: Sequence[str] = (),
) -> DataFrame:
    """Combine overlapping spans into disjoint spans with each window's totals.

    Sums ``cnt`` and the integer measures in ``also``. Each span emits a positive delta at
    ``first_end`` and a negative one at ``stop_end``, plus another positive delta if it crosses a
    block boundary. Blocks are therefore independent, and even a hot key has only a few rows per
    slide in each. The result includes ``block_end`` and omits empty windows.
    """
    measures = ["cnt", *also]
    first = col("first_end")
    stop = col("stop_end")
    boundary = windows.block_end("first_end")
    edges = stack(
        lit(3),
        *(first, lit(1)),
        *(when(stop > boundary, boundary), lit(1)),
        *(when(stop != boundary, stop), lit(-1)),
    )
    deltas = (
        spans.filter(first < stop)
        .select(*keys, *measures, edges.alias("edge", "sign"))
        .filter(col("edge").isNotNull())
        .withColumn("block_end", windows.block_end("edge"))
    )
    block_window = Window.partitionBy("block_end", *keys).orderBy("edge")
    running_frame = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return deltas.select(
        *keys,
        "block_end",
        col("edge").alias("first_end"),
        coalesce(lead("edge").over(block_window), "block_end").alias("stop_end"),
        *(
            F.sum(col(name) * col("sign")).over(running_frame).alias(name)
            for name in measures
        ),
    ).filter((first < stop) & (col("cnt") > 0))


def split_spans_by_block(spans: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Split ``spans`` at block boundaries and add ``block_end`` to each segment."""
    first = col("first_end")
    stop = col("stop_end")
    boundary = windows.block_end("first_end")
    bounds = stack(lit(2), *(first, least(stop, boundary)), *(boundary, stop))
    other_cols = [
        name for name in spans.columns if name not in ("first_end", "stop_end")
    ]
    segments = spans.select(*other_cols, bounds.alias("first_end", "stop_end")).filter(
        first < stop
    )
    return segments.withColumn("block_end", boundary)


def split_spans(spans: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Split ``spans`` into the windows ending before ``cutoff`` and those ending at or after it."""
    first = col("first_end")
    stop = col("stop_end")
    boundary = lit(cutoff).cast("long")
    return (
        spans.filter(first < boundary).withColumn("stop_end", least(stop, boundary)),
        spans.filter(stop > boundary).withColumn(
            "first_end", greatest(first, boundary)
        ),
    )


def explode_windows(spans: DataFrame, slide: int) -> DataFrame:
    """Explode each span into one row per ``window_end``."""
    window_ends = sequence(
        "first_end", col("stop_end") - slide, lit(slide).cast("long")
    )
    other_cols = [
        name
        for name in spans.columns
        if name not in ("first_end", "stop_end", "block_end")
    ]
    is_non_empty = col("first_end") < col("stop_end")
    return spans.select(
        explode(when(is_non_empty, window_ends)).alias("window_end"), *other_cols
    )


def window_counts(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Compute ``(window_end, keys, cnt)`` from per-span counts."""
    return explode_windows(add_up_spans(spans, keys, windows), windows.slide)


def sliding_counts(
    df: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Return ``(window_end, keys, cnt)`` for every window and key that has rows."""
    return window_counts(count_spans(df, keys, windows), keys, windows)


def partial_mean_aggregates(value_col: str) -> list[Column]:
    """Return the mergeable count and sum aggregates needed to compute a mean."""
    return [
        count(value_col).alias("cnt"),
        F.sum(col(value_col).cast("double")).alias("total"),
    ]


def window_means(
    spans: DataFrame, keys: Sequence[str], windows: SlidingWindows, name: str
) -> DataFrame:
    """Compute ``(window_end, keys, cnt, name)`` from per-span :func:`partial_mean_aggregates`.

    Floating-point totals are summed separately for each window, because subtracting a very large
    value from a running sum would lose precision in all later windows.
    """
    return (
        explode_windows(spans, windows.slide)
        .groupBy("window_end", *keys)
        .agg(
            F.sum("cnt").alias("cnt"),
            try_divide(F.sum("total"), F.sum("cnt")).alias(name),
        )
    )


def sliding_means(
    df: DataFrame, keys: Sequence[str], value_col: str, windows: SlidingWindows
) -> DataFrame:
    """Return ``(window_end, keys, cnt, mean_<value_col>)`` for every window and key with rows."""
    spans = df.groupBy(*keys, *windows.span()).agg(*partial_mean_aggregates(value_col))
    return window_means(spans, keys, windows, f"mean_{value_col}")


def sliding_distinct(
    df: DataFrame, keys: Sequence[str], value_col: str, windows: SlidingWindows
) -> DataFrame:
    """Compute the row count and exact distinct count of non-null values per window and key.

    Returns ``(window_end, keys, cnt, distinct)``.
    """
    return sliding_distinct_from_spans(
        count_spans(df, [*keys, value_col], windows), keys, value_col, windows
    )


def sliding_distinct_from_spans(
    spans: DataFrame, keys: Sequence[str], value_col: str, windows: SlidingWindows
) -> DataFrame:
    """Compute :func:`sliding_distinct` from span counts per key and ``value_col``.

    A span adds to the distinct count only in windows not covered by earlier spans of the same
    value. Each value is counted once per window, which makes the distinct counts additive.
    """
    window_spec = Window.partitionBy(*keys, value_col).orderBy("first_end", "stop_end")
    covered_until = F.max("stop_end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        spans.withColumn(
            "unclaimed_end", least("stop_end", greatest("first_end", covered_until))
        )
        .groupBy(*keys, "first_end", "unclaimed_end", "stop_end")
        .agg(F.sum("cnt").alias("cnt"), count(value_col).alias("values"))
    )
    segments = stack(
        lit(2),
        *("first_end", "unclaimed_end", lit(0).cast("long")),
        *("unclaimed_end", "stop_end", "values"),
    )
    spans = spans.select(
        *keys, "cnt", segments.alias("first_end", "stop_end", "distinct")
    )
    return explode_windows(
        add_up_spans(spans, keys, windows, also=["distinct"]), windows.slide
    )
