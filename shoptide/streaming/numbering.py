"""Assigns per-key row numbers across micro-batches, keeping one counter per key in state.

A running count in update mode is unioned with the events. Within a micro-batch, a row's number is
its key's running total minus the number of rows that follow it.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bitwise_not, coalesce, col, count, lit, when

from shoptide.functions.time import EVENT_TIME
from shoptide.operators.timeline import Timeline


def with_running_totals(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union watermarked ``events`` with one running ``total`` row for each key in the batch.

    ``event_time`` must be the same for all rows of a key; it determines when the counter expires.
    """
    totals = events.groupBy(EVENT_TIME, *keys).agg(count("*").alias("total"))
    return events.unionByName(totals, allowMissingColumns=True).drop(EVENT_TIME)


def assign_row_numbers(
    batch_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Assign 1-based row numbers to the events in a :func:`with_running_totals` batch.

    The row number is null if the key's counter has been evicted.
    """
    is_event = col("total").isNull()
    reverse_order = when(is_event, bitwise_not("seq")).otherwise(-(2**63))
    timeline = Timeline.of(
        batch_df.withColumn("backwards", reverse_order), keys, ["backwards"]
    )
    df = timeline.running_sum("earlier", coalesce("total", lit(-1))).rows
    row_number = when(col("earlier") >= 0, col("earlier") + 1)
    return (
        df.filter(is_event)
        .withColumn(output_col, row_number)
        .drop("total", "backwards", "earlier")
    )
