"""Pattern matching, sessionisation and funnels over ordered events per key.

Events must have non-null ``epoch_s`` and ``seq``. Matched events are returned as structs of
``epoch_s``, ``seq`` and the columns listed in ``keep``. Time limits are strict and in seconds.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count_if,
    lag,
    lit,
    min_by,
    struct,
    try_subtract,
    when,
)

from shoptide.operators.rows import union
from shoptide.operators.skew import salted_join
from shoptide.operators.timeline import Timeline
from shoptide.session import materialize

EVENT_ORDER = ("epoch_s", "seq")
ARRIVAL_ORDER = ("seq",)


def adjacent_pairs(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within: int,
    keep: Sequence[str] = (),
    order: Sequence[str] = EVENT_ORDER,
) -> DataFrame:
    """Return ``(keys, first, second)`` for each ``first`` event directly followed by a ``second``.

    Pairs may overlap. The time difference is signed, so in arrival order a second event with an
    earlier timestamp always satisfies ``within``.
    """
    flagged = _flag_events(events, keys, keep, first, second)
    flagged_event = struct("is_first", _event_struct(keep).alias("event"))
    with_previous = (
        Timeline.of(flagged, keys, order).previous("before", flagged_event).rows
    )
    within_limit = col("epoch_s") - col("before.event.epoch_s") < within
    return with_previous.filter(
        col("before.is_first") & col("is_second") & within_limit
    ).select(
        *keys, col("before.event").alias("first"), _event_struct(keep).alias("second")
    )


def followed_by(
    events: DataFrame,
    keys: Sequence[str],
    first: Column,
    second: Column,
    within: int,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Match each ``first`` event to the next ``second`` event, skipping any events in between.

    Returns ``(keys, first, second)``, where ``second`` is null if there is no match within the
    time limit. Multiple first events can match the same second event.
    """
    reverse_order = {f"{name}_backwards": bitwise_not(name) for name in EVENT_ORDER}
    flagged = _flag_events(events.filter(first | second), keys, keep, first, second)
    timeline = Timeline.of(
        flagged.withColumns(reverse_order), keys, list(reverse_order)
    )
    matches = timeline.previous(
        "next", when(col("is_second"), _event_struct(keep))
    ).rows
    within_limit = col("next.epoch_s") - col("epoch_s") < within
    return matches.filter("is_first").select(
        *keys,
        _event_struct(keep).alias("first"),
        when(within_limit, col("next")).alias("second"),
    )


def find_consecutive_runs(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    gap: int | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Find the maximal runs of consecutive events that match ``condition``.

    Returns ``(keys, first, last, length, breaker)``, where ``breaker`` is the non-matching event
    directly after the run, if any. If ``gap`` is set, a matching event at least that many seconds
    after the previous one starts a new run.
    """
    flagged = events.select(
        *keys, *EVENT_ORDER, *keep, _null_as_false(condition).alias("is_member")
    )
    is_member = col("is_member")
    previous_is_member = _null_as_false(col("before.is_member"))
    continues_run = previous_is_member
    if gap is not None:
        continues_run &= col("epoch_s") - col("before.epoch_s") < gap
    labelled = (
        Timeline.of(flagged, keys, EVENT_ORDER)
        .previous("before", struct("is_member", "epoch_s"))
        .latest("first", when(is_member & ~continues_run, _event_struct(keep)))
        .rows
    )
    return (
        labelled.filter(is_member | previous_is_member)
        .groupBy(*keys, "first")
        .agg(
            F.max(when(is_member, _event_struct(keep))).alias("last"),
            count_if(is_member).alias("length"),
            F.max(when(~is_member, _event_struct(keep))).alias("breaker"),
        )
    )


def session_pane_size(gap: int) -> int:
    """Return a pane size small enough that a key's events in one pane always share a session.

    This also holds for the wider pane around zero that integer division produces.
    """
    return max(gap // 2, 1)


def build_partial_sessions(
    events: DataFrame,
    keys: Sequence[Column | str],
    gap: int,
    count_aggs: Sequence[Column],
) -> DataFrame:
    """Pre-aggregate to ``(keys, start_s, end_s, counts)`` per pane to reduce skew when merging."""
    pane = call_function("div", col("epoch_s"), lit(session_pane_size(gap))).alias(
        "pane"
    )
    time_bounds = F.min("epoch_s").alias("start_s"), F.max("epoch_s").alias("end_s")
    return events.groupBy(*keys, pane).agg(*time_bounds, *count_aggs).drop("pane")


def merge_sessions(parts: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Merge non-overlapping partial sessions that are at most ``gap`` seconds apart."""
    window_spec = Window.partitionBy(*keys).orderBy("start_s")
    continues_session = try_subtract("start_s", lag("end_s").over(window_spec)) <= gap
    count_cols = [
        name for name in parts.columns if name not in (*keys, "start_s", "end_s")
    ]
    return (
        parts.withColumn(
            "opens", when(continues_session, None).otherwise(col("start_s"))
        )
        .withColumn("start_s", F.max("opens").over(window_spec))
        .groupBy(*keys, "start_s")
        .agg(
            F.max("end_s").alias("end_s"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
    )


def count_funnel_steps(
    events: DataFrame,
    keys: Sequence[str],
    steps: Mapping[str, Column],
    by: Sequence[str],
    time: str = "epoch_s",
) -> DataFrame:
    """Count the keys that reach each funnel step, returning ``(by, one count per step)``.

    A key reaches a step with its earliest matching event at or after the time of its previous
    step. It is grouped by the ``by`` values of its first-step event. Null keys are treated like
    any other value. To avoid sorting, each step is a min aggregate joined to the next step.
    """
    key = struct(*keys).alias("key")
    if set(by) <= set(keys):
        group = struct(*(col("key")[name].alias(name) for name in by))
    else:
        group = min_by(struct(*by), struct(time, "seq"))
    first_step, *later_steps = steps.values()
    step_time = F.min(time).alias("since")
    entries_by_key = events.filter(first_step).withColumn("key", key).groupBy("key")
    step_dfs = [materialize(entries_by_key.agg(group.alias("group"), step_time))]
    # Later steps match few events, so materialize them in one scan regardless of the step count.
    step_flags = array(*later_steps).cast("array<boolean>").alias("fits")
    later_events = events.filter(reduce(or_, later_steps, lit(False))).select(
        key, time, step_flags
    )
    later_events = materialize(later_events.distinct())
    for step in range(len(later_steps)):
        candidates = later_events.filter(col("fits")[step]).drop("fits")
        matched = salted_join(candidates, step_dfs[-1], ["key"]).filter(
            col(time) >= col("since")
        )
        step_dfs.append(matched.groupBy("key", "group").agg(step_time))
    labelled_dfs = (
        df.select("group.*", lit(name).alias("step"))
        for name, df in zip(steps, step_dfs)
    )
    count_aggs = (count_if(col("step") == name).alias(name) for name in steps)
    return union(labelled_dfs).groupBy(*by).agg(*count_aggs)


def _event_struct(keep: Sequence[str]) -> Column:
    return struct(*EVENT_ORDER, *keep)


def _null_as_false(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def _flag_events(
    events: DataFrame,
    keys: Sequence[str],
    keep: Sequence[str],
    first: Column,
    second: Column,
) -> DataFrame:
    return events.select(
        *keys, *EVENT_ORDER, *keep, first.alias("is_first"), second.alias("is_second")
    )
