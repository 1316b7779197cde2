"""Episodes: sessions that pair the earliest event of each type, such as an order and its payment."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, when

from shoptide.functions.time import EVENT_TIME
from shoptide.operators.grouping import aggregate_by_session
from shoptide.sources.outputs import Routes
from shoptide.streaming.job import StreamJob
from shoptide.streaming.stepwise import Stepwise


def write_episode_outcomes(
    job: StreamJob,
    events: DataFrame,
    keys: Sequence[str],
    gap_s: Column | int,
    min_aggs: Sequence[Column],
    classify: Callable[[DataFrame], DataFrame],
    routes: Routes,
) -> None:
    """Compute the minimum aggregates ``min_aggs`` per session, then ``classify`` and write them.

    A job started on live input emits a session as soon as all its aggregates are non-null. With
    stored input every key stays open until the end, so its one row is best kept in the state store.
    """
    if job.started_live:
        job.write_steps(
            emit_episodes_eagerly(events, keys, gap_s, min_aggs).then(classify), routes
        )
    else:
        job.write(
            classify(aggregate_by_session(events, keys, gap_s, *min_aggs)), routes
        )


def emit_episodes_eagerly(
    events: DataFrame,
    keys: Sequence[str],
    gap_s: Column | int,
    min_aggs: Sequence[Column],
) -> Stepwise:
    """Like :func:`aggregate_by_session`, but emit each session once it is complete or expired.

    A session is complete when the watermark has passed an event for every aggregate. On-time events
    are released in event-time order, so a non-null minimum is final. An emitted session stays in
    state until it expires, to suppress duplicates.
    """
    session_end = F.max(col("epoch_s") + gap_s).alias("until")
    per_second = (
        events.groupBy(EVENT_TIME, "epoch_s", *keys)
        .agg(session_end, *min_aggs)
        .drop(EVENT_TIME)
    )
    agg_cols = per_second.columns[-len(min_aggs) :]
    is_complete = reduce(and_, map(isnotnull, agg_cols))

    def merge_sessions(
        partials_df: DataFrame, watermark: int
    ) -> tuple[DataFrame, DataFrame]:
        window = Window.partitionBy(*keys).orderBy("epoch_s")
        previous_end = F.max("until").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        session_start = when(col("epoch_s") <= previous_end, None).otherwise(
            col("epoch_s")
        )
        sessions = (
            partials_df.withColumn("opens", session_start)
            .withColumn("epoch_s", F.max("opens").over(window))
            .groupBy("epoch_s", *keys)
            .agg(
                *(F.max(name).alias(name) for name in ("until", "reported")),
                *(F.min(name).alias(name) for name in agg_cols),
            )
        )
        is_expired = col("until") <= watermark
        output_df = sessions.filter(
            ~col("reported") & (is_complete | is_expired)
        ).select(*keys, *agg_cols)
        return output_df, sessions.filter(~is_expired).withColumn(
            "reported", is_complete
        )

    return Stepwise(
        per_second.withColumn("reported", lit(False)), merge_sessions, every=1
    )
