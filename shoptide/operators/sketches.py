"""Mergeable, bounded-size sketches for approximate distinct counts and frequent values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
)

from shoptide.session import get_shuffle_partitions

# A theta sketch retains the 2**14 smallest hashes (at most 128 KiB). It is exact below that
# cardinality, has a standard error of 0.8% above it, and is independent of input order.
SKETCH_SIZE_LOG2 = 14


def distinct_sketch(value: Column | str) -> Column:
    """Aggregate values into a theta sketch for distinct counting."""
    return theta_sketch_agg(value, SKETCH_SIZE_LOG2)


def union_sketches(sketch: Column | str) -> Column:
    """Aggregate theta sketches into a sketch of their union."""
    return theta_union_agg(sketch, SKETCH_SIZE_LOG2)


def estimate_overlaps(sketches: DataFrame, key: str) -> DataFrame:
    """Estimate the intersection and union sizes for every pair of ``(key, sketch)`` rows.

    Returns ``(key_a, key_b, both, either)``. Pairs are partitioned into a grid with about one cell
    per task, so each sketch is shuffled once per grid row and column instead of once per pair.
    """
    grid_size = math.isqrt(get_shuffle_partitions(sketches.sparkSession)) + 1
    bucket = pmod(F.hash(key), lit(grid_size))
    all_buckets = explode(sequence(lit(0), lit(grid_size - 1)))
    left = sketches.select(bucket, all_buckets, key, "sketch").toDF(
        "row", "column", "key_a", "a"
    )
    right = sketches.select(all_buckets, bucket, key, "sketch").toDF(
        "row", "column", "key_b", "b"
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", SKETCH_SIZE_LOG2))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        left.join(right.hint("merge"), ["row", "column"])
        .filter(col("key_a") < col("key_b"))
        .select(
            "key_a",
            "key_b",
            intersection_size.alias("both"),
            union_size.alias("either"),
        )
        .withColumn("both", least("both", "either"))
    )


def find_frequent_values(
    df: DataFrame, keys: Sequence[str], value_col: str, min_share: float
) -> DataFrame:
    """Find the values that account for at least ``min_share`` of a group's rows.

    Returns ``(keys, value_col, estimate, total)``. A frequent-items sketch tracks a fixed number
    of values, enough to keep the error of each estimate within ``min_share / 20``. Values with a
    share as low as ``0.9 * min_share`` may also be returned.
    """
    max_error = min_share / 20
    threshold = min_share - max_error
    top_k = call_function(
        "approx_top_k",
        col(value_col),
        lit(math.ceil(2 / threshold)),
        lit(math.ceil(4 / max_error)),
    )
    return (
        df.groupBy(*keys)
        .agg(top_k.alias("top"), count(value_col).alias("total"))
        .select(*keys, inline("top").alias(value_col, "estimate"), "total")
        .filter(col("estimate") >= col("total") * threshold)
    )
