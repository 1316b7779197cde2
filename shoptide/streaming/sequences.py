"""Streaming versions of the :mod:`shoptide.operators.sequences` patterns, with identical results.

Event-time operators require watermarked ``events``. Each event is buffered in the state store under
its own ``seq`` until the watermark passes it, which distributes a hot key across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, window

from shoptide.functions.time import EVENT_TIME
from shoptide.operators import arrivals, sequences
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.sequences import ARRIVAL_ORDER, EVENT_ORDER
from shoptide.session import materialize
from shoptide.streaming.stepwise import ALL_TIME, Step, Stepwise, buffer_in_event_order


def match_adjacent_arrivals(
    events: DataFrame,
    keys: Sequence[str],
    is_first: Column,
    is_second: Column,
    within: int,
) -> Stepwise:
    """Match adjacent pairs in arrival order and emit them immediately.

    Each batch loads and saves the latest event only for the keys it contains, so the data it sorts
    and writes does not grow with the number of previously seen keys.
    """
    order_by = ("is_new", *ARRIVAL_ORDER)

    def get_latest_events(df: DataFrame) -> DataFrame:
        latest_values = (
            max_by(name, "seq").alias(name) for name in df.columns if name not in keys
        )
        return df.groupBy(*keys).agg(*latest_values)

    def step(df: DataFrame, _: int) -> tuple[DataFrame, DataFrame]:
        pairs = sequences.adjacent_pairs(
            df, keys, *_match_flag_columns(), within, ["is_new"], order_by
        )
        return pairs, get_latest_events(df.filter("is_new = 1")).withColumn(
            "is_new", lit(0)
        )

    flagged_df = events.select(
        *keys,
        *EVENT_ORDER,
        *_alias_match_flags(is_first, is_second),
        lit(1).alias("is_new"),
    )
    return Stepwise(
        flagged_df,
        step,
        compact=lambda state: get_latest_events(state).filter(_match_flag_columns()[0]),
        keys=keys,
    )


def pair_arrivals(events: DataFrame, keys: Sequence[str], sides: int) -> Stepwise:
    """Emit each :func:`~shoptide.operators.arrivals.pair_on_arrival` outcome once it is final.

    State holds only the pending rows and the clock. Pending rows expire when the input ends.
    """

    def step(df: DataFrame, _: int) -> tuple[DataFrame, DataFrame]:
        outcomes = materialize(arrivals.pair_on_arrival(df, keys, sides))
        is_pending = col("outcome") == arrivals.WAITING
        pending_df = outcomes.filter(is_pending).select("waiter.*")
        next_state = union([pending_df, arrivals.snapshot_clock_state(df)])
        return outcomes.filter(~is_pending), next_state.withColumn(
            "turn", lit(arrivals.FIRST_TURN)
        )

    def expire_pending(state: DataFrame) -> DataFrame:
        return filter_not_null(state, "half").select(
            struct("*").alias("waiter"),
            lit(None).cast(state.schema).alias("partner"),
            lit(arrivals.EXPIRED).alias("outcome"),
            lit(None).cast("long").alias("decided"),
        )

    return Stepwise(events, step, finish=expire_pending)


def adjacent_pairs(
    events: DataFrame,
    keys: Sequence[str],
    is_first: Column,
    is_second: Column,
    within: int,
) -> Stepwise:
    """Emit adjacent pairs in event-time order once the watermark passes the second event."""

    def step(df: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
        pairs = sequences.adjacent_pairs(df, keys, *_match_flag_columns(), within)
        unexpired_df = df.filter(_can_still_match("epoch_s", within, watermark))
        return pairs, _get_pending_pair_starts(unexpired_df, keys, struct(*EVENT_ORDER))

    return _apply_in_event_order(
        events, keys, _alias_match_flags(is_first, is_second), step
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    is_first: Column,
    is_second: Column,
    within: int,
) -> Stepwise:
    """Emit each ``is_first`` event once the watermark passes its match or it times out."""

    def step(df: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
        matches = sequences.followed_by(df, keys, *_match_flag_columns(), within)
        is_pending = col("second").isNull() & _can_still_match(
            "first.epoch_s", within, watermark
        )
        first_flags = _alias_match_flags(lit(True), lit(False))
        return matches.filter(~is_pending), matches.filter(is_pending).select(
            *keys, "first.*", *first_flags
        )

    return _apply_in_event_order(
        events, keys, _alias_match_flags(is_first, is_second), step
    )


def detect_runs(
    events: DataFrame, keys: Sequence[str], is_member: Column, gap: int
) -> Stepwise:
    """Emit ``(keys, first, last, length)`` for each run once it is broken or ``gap`` has elapsed.

    An open run is kept in state as its last event, with the preceding events summarized in the
    ``earlier`` column.
    """
    summary_type = "struct<first: struct<epoch_s: bigint, seq: bigint>, length: bigint>"

    def step(df: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
        runs = sequences.find_consecutive_runs(
            df, keys, col("member"), gap, keep=["earlier"]
        ).select(
            *keys,
            coalesce("first.earlier.first", col("first").dropFields("earlier")).alias(
                "first"
            ),
            col("last").dropFields("earlier").alias("last"),
            (col("length") + coalesce("first.earlier.length", lit(0))).alias("length"),
            (
                col("breaker").isNull()
                & _can_still_match("last.epoch_s", gap, watermark)
            ).alias("open"),
        )
        summary = struct("first", (col("length") - 1).alias("length")).alias("earlier")
        next_state = runs.filter("open").select(
            *keys, "last.*", lit(True).alias("member"), summary
        )
        return runs.filter(~col("open")).drop("open"), next_state

    columns = [is_member.alias("member"), lit(None).cast(summary_type).alias("earlier")]
    return _apply_in_event_order(events, keys, columns, step)


def sessionize_stream(
    events: DataFrame, keys: Sequence[str], gap: int, counts: Sequence[Column]
) -> Stepwise:
    """Emit ``(keys, start_s, end_s, counts)`` for each session once no event can extend it.

    The watermark only determines when a partial session is complete; gaps are measured on
    ``epoch_s`` itself.
    """
    pane = sequences.session_pane_size(gap)

    def step(df: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
        sessions = sequences.merge_sessions(df, keys, gap)
        is_open = (col("end_s") >= watermark // pane * pane - gap) & lit(
            watermark < ALL_TIME
        )
        return sessions.filter(~is_open), sessions.filter(is_open)

    group_cols = [window(EVENT_TIME, f"{pane} seconds"), *keys]
    partial_sessions = sequences.build_partial_sessions(
        events, group_cols, gap, counts
    ).drop("window")
    return Stepwise(partial_sessions, step, every=pane)


def _apply_in_event_order(
    events: DataFrame, keys: Sequence[str], columns: Sequence[Column], step: Step
) -> Stepwise:
    """Apply ``step`` to the events in event-time order."""
    buffered_df = buffer_in_event_order(
        events.select(EVENT_TIME, *keys, *EVENT_ORDER, *columns)
    )
    return Stepwise(buffered_df, step, every=1)


def _alias_match_flags(is_first: Column, is_second: Column) -> list[Column]:
    return [is_first.alias("is_first"), is_second.alias("is_second")]


def _match_flag_columns() -> list[Column]:
    return [col("is_first"), col("is_second")]


def _can_still_match(time_col: str, timeout: int, watermark: int) -> Column:
    """Return whether a future event can be less than ``timeout`` seconds after ``time_col``."""
    return col(time_col) > watermark + 1 - timeout


def _get_pending_pair_starts(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the latest event for each key, if it can start a pair."""
    latest_values = (
        max_by(name, order_by).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values).filter("is_first")
