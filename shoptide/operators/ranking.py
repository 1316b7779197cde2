"""Top-N rankings per group and per sliding window, with text report formatting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from shoptide.functions.time import format_utc
from shoptide.operators.skew import salted_join
from shoptide.operators.sliding import (
    SlidingWindows,
    add_up_spans,
    split_spans_by_block,
    explode_windows,
)
from shoptide.session import materialize_with_count

SLOTS_PER_BLOCK = 2**16


def top_n(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank``.

    Spark limits each group to ``n`` rows per task before the shuffle, so large groups are safe.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    ranked = df.withColumn("rank", rank).filter(col("rank") <= n)
    return ranked.withColumn("rank", col("rank").cast("long"))


def window_top_n(
    spans: DataFrame,
    key: str,
    windows: SlidingWindows,
    n: int,
    also: Sequence[str] = (),
) -> DataFrame:
    """Return ``(window_end, rank, key, cnt, also)`` for each window's ``n`` most frequent keys.

    Ties go to the smaller key. Long-tail keys that cannot reach the top ``n`` are pruned before
    spans are sorted and summed. Pruning is lossless: keys are hashed into buckets, and a bucket's
    total for a block is an upper bound on its keys' counts in any window of that block. ``spans``
    is read three times, so it should be cached or materialized.
    """
    bucket = pmod(xxhash64(key), lit(SLOTS_PER_BLOCK))
    block_spans = split_spans_by_block(spans, windows).withColumn("slot", bucket)
    candidate_buckets, bucket_count = materialize_with_count(
        block_spans.groupBy("block_end", "slot")
        .agg(F.sum("cnt").alias("cnt"))
        .join(_compute_pruning_thresholds(spans, key, windows, n), "block_end", "left")
        .fillna({"bar": 0})
        .filter("cnt >= bar")
        .drop("cnt")
    )
    block_spans = salted_join(
        block_spans, candidate_buckets, ["block_end", "slot"], lookup_rows=bucket_count
    )
    candidates = (
        add_up_spans(block_spans, [key, "bar"], windows, also)
        .filter("cnt >= bar")
        .drop("bar")
    )
    ranked = top_n(
        explode_windows(candidates, windows.slide),
        ["window_end"],
        [desc("cnt"), key],
        n,
    )
    return ranked.select("window_end", "rank", key, "cnt", *also)


def format_ranking_report(
    ranking: DataFrame, key: str, label: str, unit: str
) -> DataFrame:
    """Return ``(window_end, report)``: a UTC time header, then lines like ``1. item=501 views=42``."""
    line = concat_ws("", "rank", lit(f". {label}="), key, lit(f" {unit}="), "cnt")
    lines = sort_array(collect_list(struct("rank", line.alias("line"))))["line"]
    return ranking.groupBy("window_end").agg(
        concat_ws("\n", format_utc("window_end"), lines).alias("report")
    )


def _compute_pruning_thresholds(
    spans: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Return ``(block_end, bar)``: a count that at least ``n`` keys reach in every window of a block.

    Using only each pane's top keys is safe, because omitting spans can only lower the threshold.
    """
    top_spans = top_n(spans, ["first_end", "stop_end"], [desc("cnt")], 2 * n)
    min_counts = (
        add_up_spans(top_spans, [key], windows)
        .groupBy("block_end", key)
        .agg(
            F.min("cnt").alias("bar"),
            expr("sum(stop_end - first_end)").alias("covered"),
        )
        .filter(col("covered") >= windows.size)
    )
    ranked = top_n(min_counts, ["block_end"], [desc("bar")], n)
    return ranked.filter(col("rank") == n).select("block_end", "bar")
