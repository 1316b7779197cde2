"""Windowed aggregations that give the same results in batch and on watermarked streams.

Streams must be watermarked on ``event_time``, which only determines when a group is finalised.
All output values are computed from ``epoch_s``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    session_window,
    timestamp_seconds,
    window,
)

from shoptide.functions.time import EVENT_TIME, window_end


def aggregate_by_window(
    df: DataFrame, keys: Sequence[str], window_seconds: int, *aggregates: Column
) -> DataFrame:
    """Aggregate by key and tumbling window, returning ``(window_end, keys, aggregates)``."""
    return (
        df.groupBy(*_window_group_keys(df, window_seconds), *keys)
        .agg(*aggregates)
        .drop("window")
    )


def count_distinct_by_window(
    df: DataFrame,
    keys: Sequence[str],
    window_seconds: int,
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact count of distinct non-null values per key and tumbling window.

    Returns ``(window_end, keys, output_col)``.

    Streaming does not support distinct counts, and ``dropDuplicates`` would shuffle every copy of a
    hot value to one task. A two-stage aggregation deduplicates before the shuffle.
    """
    value_counts = df.groupBy(
        *_window_group_keys(df, window_seconds), *keys, value_col
    ).count()
    group_cols = [
        column for column in value_counts.columns if column not in (value_col, "count")
    ]
    return (
        value_counts.groupBy(*group_cols)
        .agg(count(value_col).alias(output_col))
        .drop("window")
    )


def aggregate_by_session(
    df: DataFrame,
    keys: Sequence[str],
    gap_seconds: Column | int | None,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by key and session window, returning ``(keys, aggregates)``.

    Each row keeps its session open for ``gap_seconds``, inclusive. A stream emits a session once
    the watermark passes its end. If ``gap_seconds`` is None (batch only), all rows of a key form
    a single session.
    """
    if gap_seconds is None:
        return df.groupBy(*keys).agg(*aggregates)
    event_time = col(EVENT_TIME) if df.isStreaming else timestamp_seconds("epoch_s")
    gap_duration = concat(
        lit(gap_seconds).cast("string"), lit(" seconds 500 milliseconds")
    )
    sessions = df.groupBy(session_window(event_time, gap_duration), *keys)
    return sessions.agg(*aggregates).drop("session_window")


def _window_group_keys(df: DataFrame, window_seconds: int) -> list[Column]:
    end = window_end("epoch_s", window_seconds).alias("window_end")
    return (
        [window(EVENT_TIME, f"{window_seconds} seconds"), end]
        if df.isStreaming
        else [end]
    )
