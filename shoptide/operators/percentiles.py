"""Exact percentiles computed from a histogram, so no task holds all of a group's raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``(keys, value_col, cnt, at_or_below, known)`` for each distinct value in a group.

    Null values get their own row and ``cnt`` but are excluded from ``at_or_below`` and ``known``.
    Intended for coarse-grained values, such as seconds, with low cardinality per group.
    """
    window = Window.partitionBy(*keys)
    non_null_count = F.sum(when(col(value_col).isNotNull(), col("cnt")))
    return (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("cnt"))
        .withColumns(
            {
                "at_or_below": non_null_count.over(window.orderBy(value_col)),
                "known": non_null_count.over(window),
            }
        )
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for the nearest-rank percentile of a cumulative histogram."""
    return F.min(
        when(col("at_or_below") * 100 >= col("known") * percent, col(value_col))
    )
