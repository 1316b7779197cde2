"""Watermark handling for live streams and replays of stored input.

A watermark normally lags the maximum event time by a fixed delay, so the final windows never close.
For stored input, the job uses an unbounded delay and advances the watermark explicitly by writing
*ticks* (synthetic far-future timestamps) to a small directory that its queries monitor. Ticks move
the watermark up to the earliest row not yet replayed, and past all rows once the replay ends.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    timestamp_millis,
    unix_seconds,
)

from shoptide.functions.time import EVENT_TIME
from shoptide.sources.files import Folder

# Upper bound in epoch seconds, about 60,000 years after Spark's initial watermark of 1970.
MAX_EVENT_TIME = 2 * 10**12

# A delay covering the entire event-time range: no row is late and only ticks advance the watermark.
UNBOUNDED_DELAY = MAX_EVENT_TIME

LAST_TICK = MAX_EVENT_TIME + 3 * UNBOUNDED_DELAY


def tick_before(epoch_s: int) -> int:
    """Return the tick that advances an unbounded-delay watermark to just before ``epoch_s``."""
    return min(max(epoch_s, 0), MAX_EVENT_TIME - 1) + UNBOUNDED_DELAY


def with_watermark(
    events: DataFrame,
    delay_seconds: int,
    time_col: Column | str = "epoch_s",
    ticks: DataFrame | None = None,
    condition: Column | None = None,
) -> DataFrame:
    """Add a watermarked ``event_time`` and filter by ``condition``.

    Filtered-out events still advance the watermark. Out-of-range times are clamped, which only
    affects when a row is emitted. The delay includes an extra millisecond because Spark also drops
    rows whose event time equals the watermark.
    """
    clamped = least(greatest(time_col, lit(0)), lit(MAX_EVENT_TIME - 1))
    events = events.withColumn(
        EVENT_TIME, timestamp_millis(greatest(clamped * 1000, lit(1)))
    )
    if ticks is not None:
        # Non-nullable like the event timestamps, so the state key schema is stable if either side is empty.
        tick = timestamp_millis(coalesce(col("value").cast("long"), lit(0)) * 1000)
        events = events.unionByName(
            ticks.select(tick.alias(EVENT_TIME)), allowMissingColumns=True
        )
    event_time_s = unix_seconds(EVENT_TIME)
    events = events.withWatermark(EVENT_TIME, f"{delay_seconds} seconds 1 millisecond")
    events = events.filter(event_time_s < MAX_EVENT_TIME)
    # Reference the event-time column to stop Spark from pushing the filter below the watermark.
    return (
        events if condition is None else events.filter(condition | (event_time_s < 0))
    )


def read_batch_watermark(checkpoint: Folder, batch_id: int) -> int:
    """Read a micro-batch's watermark, rounded down to epoch seconds, or -1 if it has none."""
    if batch_id < 0:
        return -1
    # Spark does not pass the watermark to sinks, but writes it to the offset log before each batch.
    metadata = json.loads(checkpoint.read_text(f"offsets/{batch_id}").splitlines()[1])
    return (metadata["batchWatermarkMs"] or -1) // 1000
