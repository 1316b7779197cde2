"""Traffic leaderboard: a snapshot of each sliding window at the time it closes.

A window is closed by the first event of any type at or after its end. A view counts only in windows
that are still open when it arrives. Open-window state is stored as spans per item and per user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, least, lit, stack, when

from shoptide.functions.time import window_end
from shoptide.operators.arrivals import snapshot_clock_state, with_clock_reached
from shoptide.operators.ranking import window_top_n
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.sliding import (
    SlidingWindows,
    sliding_distinct_from_spans,
    split_spans,
)
from shoptide.operators.timeline import Timeline
from shoptide.plans.behavior import VIEW, is_behavior
from shoptide.session import materialize, materialize_with_metrics

LEADERBOARD_COLUMNS = ("window_end", "rank", "item_id", "cnt", "pv", "uv", "closed_seq")
LATE_COLUMNS = ("seq", "user_id", "item_id", "epoch_s", "missed_windows")


def to_leaderboard_arrivals(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Convert events to arrivals that drive the event-time clock; views are spans of ``cnt`` 1."""
    return events.select(
        col("seq").alias("turn"),
        lit(0).alias("side"),
        "epoch_s",
        "user_id",
        "item_id",
        *windows.span(),
        when(is_behavior(VIEW), lit(1).cast("long")).alias("cnt"),
    )


def advance_leaderboard(
    df: DataFrame, windows: SlidingWindows, top_n: int
) -> tuple[DataFrame, DataFrame]:
    """Process new arrivals and return the output rows and the updated open-window state.

    ``df`` is the union of the new arrivals and the state from the previous call. The output has
    ``LEADERBOARD_COLUMNS`` for newly closed windows and ``LATE_COLUMNS`` for late views that missed
    at least one window.
    """
    timeline = Timeline.of(filter_not_null(df, "epoch_s"), [], ["turn"])
    arrivals, metrics = materialize_with_metrics(
        timeline.running_max("clock", col("epoch_s")).rows.withColumn(
            "first_open", window_end("clock", windows.slide)
        ),
        first_open=F.max("first_open"),
    )
    views = filter_not_null(arrivals, "cnt")
    missed_windows = (
        least("first_open", "stop_end") - col("first_end")
    ) / windows.slide
    with_lateness = views.withColumns(
        {"seq": col("turn"), "missed_windows": missed_windows.cast("long")}
    )

    counted_views = views.withColumn("first_end", col("first_open")).filter(
        "first_end < stop_end"
    )
    stacked_keys = stack(lit(2), "item_id", lit(None), lit(None), "user_id")
    new_spans = counted_views.select(
        "first_end", "stop_end", "cnt", stacked_keys.alias("item_id", "user_id")
    )
    spans = materialize(
        new_spans.unionByName(df.filter(isnull("epoch_s")).select(new_spans.columns))
        .groupBy("item_id", "user_id", "first_end", "stop_end")
        .agg(F.sum("cnt").alias("cnt"))
    )
    closed_spans, open_spans = split_spans(spans, metrics["first_open"] or 0)
    leaderboard = with_clock_reached(
        materialize(_build_leaderboard(closed_spans, windows, top_n)),
        col("window_end"),
        arrivals,
        1,
    )
    results = [
        leaderboard.withColumn("closed_seq", col("reached.turn")).select(
            *LEADERBOARD_COLUMNS
        ),
        with_lateness.filter("missed_windows > 0").select(*LATE_COLUMNS),
    ]
    return union(results), union([open_spans, snapshot_clock_state(arrivals)])


def flush_leaderboard(
    state: DataFrame, windows: SlidingWindows, top_n: int
) -> DataFrame:
    """Emit the windows still open at end of input, in the ``advance_leaderboard`` output schema."""
    leaderboard = _build_leaderboard(state, windows, top_n)
    missing_cols = [
        name
        for name in (*LEADERBOARD_COLUMNS, *LATE_COLUMNS)
        if name not in leaderboard.columns
    ]
    return leaderboard.withColumns(dict.fromkeys(missing_cols, lit(None).cast("long")))


def _build_leaderboard(
    spans: DataFrame, windows: SlidingWindows, top_n: int
) -> DataFrame:
    def select_spans(key: str) -> DataFrame:
        return filter_not_null(spans, key).select(key, "first_end", "stop_end", "cnt")

    traffic = sliding_distinct_from_spans(
        select_spans("user_id"), [], "user_id", windows
    )
    ranking = window_top_n(select_spans("item_id"), "item_id", windows, top_n)
    return ranking.join(traffic.toDF("window_end", "pv", "uv"), "window_end")
