"""As-of and interval joins. Both sides require non-null ``epoch_s`` and ``seq``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, struct, when

from shoptide.functions.time import floor_div
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.skew import grid_join
from shoptide.operators.timeline import Timeline


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    lookback: int,
    time_col: str = "epoch_s",
) -> DataFrame:
    """Add a ``match`` struct to each ``left`` row, holding the latest ``right`` row for its key.

    A match must be at or before the row's ``time_col`` and at most ``lookback`` earlier; ties go to
    the higher ``seq``. Null keys never match. The two sides are merged in time order, which avoids
    generating candidate pairs only to discard them.
    """
    payload = struct(*(name for name in right.columns if name not in join_keys))
    candidates = filter_not_null(right, *join_keys).select(
        *join_keys, time_col, "seq", payload.alias("offer"), lit(0).alias("side")
    )
    combined = union([left.withColumn("side", lit(1)), candidates])
    merged = (
        Timeline.of(combined, join_keys, [time_col, "side", "seq"])
        .latest("match", col("offer"))
        .rows
    )
    within_lookback = col(time_col) - col("match")[time_col] <= lookback
    return merged.filter(col("side") == 1).select(
        *left.columns, when(within_lookback, col("match")).alias("match")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    time_cols: tuple[str, str],
    lower: int,
    upper: int,
) -> DataFrame:
    """Join rows with equal keys where ``lower <= right time - left time <= upper``.

    ``time_cols`` names the left and right time columns. The sides must share no column names other
    than the join keys. A time bucket is added to the join key, so a hot key is spread across many
    tasks and only rows that are close in time are compared.
    """
    if lower > upper:
        raise ValueError(f"The lower bound {lower} is above the upper bound {upper}.")
    left_time, right_time = map(col, time_cols)
    # Wider buckets replicate fewer rows into a second bucket but compare more non-matching rows.
    bucket_width = 4 * (upper - lower + 1)
    buckets = sequence(
        floor_div(right_time - upper, bucket_width),
        floor_div(right_time - lower, bucket_width),
    )
    left = filter_not_null(left, *join_keys).withColumn(
        "slot", floor_div(left_time, bucket_width)
    )
    right = filter_not_null(right, *join_keys).withColumn("slot", explode(buckets))
    within_interval = (right_time - left_time).between(lower, upper)
    return (
        grid_join(left, right, [*join_keys, "slot"])
        .filter(within_interval)
        .drop("slot")
    )
