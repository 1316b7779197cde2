"""Stream-stream interval join.

Spark's built-in stream-stream join keeps all rows for a join key in one task's state. Here each
row is buffered under its own ``seq``, and the batch join, which splits hot keys, matches the rows
once both sides are complete.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shoptide.functions.time import EVENT_TIME
from shoptide.operators import joins
from shoptide.operators.rows import filter_not_null, union
from shoptide.streaming.stepwise import Stepwise, buffer_in_event_order


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    lower: int,
    upper: int,
) -> Stepwise:
    """Join two watermarked streams with the same semantics as the batch interval join."""
    left_time, right_time = map(col, time_cols)

    def step(df: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
        sides = (
            filter_not_null(df, time_col).select(
                *side.drop(EVENT_TIME).columns, df["is_new"].alias(flag_col)
            )
            for side, time_col, flag_col in zip(
                (left, right), time_cols, ("new_left", "new_right")
            )
        )
        pairs = joins.interval_join(*sides, keys, time_cols, lower, upper)
        can_still_match = (left_time + upper > watermark) | (
            right_time - lower > watermark
        )
        return (
            pairs.filter("new_left OR new_right").drop("new_left", "new_right"),
            df.filter(can_still_match).withColumn("is_new", lit(False)),
        )

    buffered_df = buffer_in_event_order(union([left, right])).withColumn(
        "is_new", lit(True)
    )
    return Stepwise(buffered_df, step, every=1)
