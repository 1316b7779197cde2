"""Arrival-order processing driven by a watermark: the maximum event time seen so far.

Rows arrive in ``(turn, side)`` order. With multiple input sides, numbered from 0, the watermark is
the minimum of the per-side watermarks. The semantics are sequential but execution is parallel: the
watermark is a running aggregate over distinct seconds, and pairing uses row position parity.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bitwise_not,
    col,
    greatest,
    lit,
    struct,
    when,
)

from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.skew import salted_join
from shoptide.operators.timeline import Timeline
from shoptide.session import materialize, materialize_with_count

PAIRED = "paired"
REPLACED = "replaced"
EXPIRED = "expired"
WAITING = "waiting"

# Sentinel ``turn`` values that sort before and after all input rows.
FIRST_TURN, LAST_TURN = -(2**63), 2**63 - 1


def with_clock_reached(
    df: DataFrame, target_time: Column, arrivals: DataFrame, num_sides: int
) -> DataFrame:
    """Add ``reached``, the ``(turn, side)`` at which the watermark first reaches ``target_time``.

    The column is null if ``arrivals`` never advance the watermark that far.
    """
    df = df.withColumn("second", target_time)
    event_times = filter_not_null(arrivals, "epoch_s").select(
        col("epoch_s").alias("second"), "side", "turn"
    )
    # In descending time order, the running max of ~turn is the first arrival at or after each time.
    inverted_turns = [
        when(col("side") == side, bitwise_not("turn")) for side in range(num_sides)
    ]
    seconds, second_count = materialize_with_count(
        union([event_times, df.select("second")])
        .groupBy("second", bitwise_not("second").alias("backwards"))
        .agg(
            *(
                F.max(turn).alias(f"at_{side}")
                for side, turn in enumerate(inverted_turns)
            )
        )
    )
    timeline = Timeline.of(seconds, [], ["backwards"])
    first_arrivals = []
    for side in range(num_sides):
        timeline = timeline.running_max(f"from_{side}", col(f"at_{side}"))
        first_arrivals.append(_arrival_position(bitwise_not(f"from_{side}"), lit(side)))
    watermarks = filter_not_null(
        timeline.rows, *(f"from_{side}" for side in range(num_sides))
    )
    watermarks = watermarks.select(
        "second", array_max(array(*first_arrivals)).alias("reached")
    )
    return salted_join(df, watermarks, ["second"], "left", second_count).drop("second")


def pair_on_arrival(
    arrivals: DataFrame, keys: Sequence[str], num_sides: int
) -> DataFrame:
    """Pair rows in arrival order, returning ``(waiter, partner, outcome, decided)`` per buffered row.

    ``half`` is 0 or 1, or null for a row that only advances the watermark. An arriving row becomes
    the ``partner`` of a buffered row with the same key and the opposite ``half``. Otherwise it is
    buffered, replacing any buffered row with the same key and ``half``, and expires once the
    watermark passes its ``deadline``. ``waiter`` and ``partner`` are full-row structs. ``decided``
    is the ``turn`` at which the outcome was determined, or null while the row is still pending.
    """
    position = _arrival_position(col("turn"), col("side"))
    pairable = with_clock_reached(
        filter_not_null(arrivals, "half"), col("deadline") + 1, arrivals, num_sides
    )
    expiry = when(col("reached").isNotNull(), greatest(position, "reached"))
    entry = struct(struct(*arrivals.columns).alias("row"), expiry.alias("expiry"))
    entries = materialize(pairable.select(*keys, "turn", "side", entry.alias("entry")))
    # A row's outcome is computed on the next row of its key, so append a sentinel row per key.
    sentinels = entries.select(
        *keys, lit(LAST_TURN).alias("turn"), lit(num_sides).alias("side")
    )

    previous_expired = (col("before.expiry") < position).eqNullSafe(True)
    matches_previous = ~previous_expired & (
        col("before.row.half") != col("entry.row.half")
    ).eqNullSafe(True)
    sequenced = (
        Timeline.of(
            union([entries, sentinels.distinct()]), keys, ["turn", "side"], like=entries
        )
        .previous("before", col("entry"))
        .running_sum("place", lit(1))
        .previous("start", when(~matches_previous, col("place")))
        .rows
    )
    # In a run of consecutive matches, rows alternate between being buffered and completing a pair.
    previous_buffered = (col("place") - col("start")) % 2 == 1
    is_sentinel = col("entry").isNull()
    outcome = (
        when(previous_expired, EXPIRED)
        .when(matches_previous, PAIRED)
        .when(is_sentinel, WAITING)
        .otherwise(REPLACED)
    )
    return sequenced.filter(previous_buffered).select(
        col("before.row").alias("waiter"),
        when(matches_previous, col("entry.row")).alias("partner"),
        outcome.alias("outcome"),
        when(previous_expired, col("before.expiry.turn"))
        .when(~is_sentinel, col("turn"))
        .alias("decided"),
    )


def select_pair_member(half: int) -> Column:
    """Return whichever of ``waiter`` and ``partner`` has the given ``half``, or null if neither."""
    return when(col("waiter.half") == half, col("waiter")).otherwise(col("partner"))


def snapshot_clock_state(arrivals: DataFrame) -> DataFrame:
    """Return one row per side with its maximum event time, for restoring the watermark."""
    max_event_times = (
        filter_not_null(arrivals, "epoch_s")
        .groupBy("side")
        .agg(F.max("epoch_s").alias("epoch_s"))
    )
    return max_event_times.withColumn("turn", lit(FIRST_TURN))


def _arrival_position(turn: Column, side: Column) -> Column:
    return struct(turn.alias("turn"), side.alias("side"))
