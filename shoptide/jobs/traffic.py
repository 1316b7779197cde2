"""Jobs that count page views, visitors and sessions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    isnull,
    lit,
    to_date,
    unix_date,
    unix_seconds,
    when,
)

from shoptide.functions.bitmaps import BITMAP_BITS, HASH_MULTIPLIER
from shoptide.functions.time import HOUR
from shoptide.operators import bloom
from shoptide.operators.sequences import session_pane_size
from shoptide.operators.sliding import (
    SlidingWindows,
    partial_mean_aggregates,
    window_means,
)
from shoptide.plans import behavior, board, estimates, traffic
from shoptide.plans.behavior import VIEW, SESSION_GAP, is_behavior, filter_page_views
from shoptide.plans.items import TOP_ITEMS
from shoptide.plans.traffic import TRAFFIC_WINDOWS
from shoptide.session import materialize_with_metrics, temporary_tables
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.outputs import Outputs, Routes
from shoptide.sources.readers import Source, read_events
from shoptide.sources.tables import create_empty_df
from shoptide.streaming.job import DEFAULT_RUN_CONFIG, Run, StreamJob
from shoptide.streaming.sequences import sessionize_stream
from shoptide.streaming.sliding import emit_closed_spans
from shoptide.streaming.stepwise import Stepwise


def page_views(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = HOUR,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream behavior logs and write each window's view count to the ``page_views`` table."""
    job = StreamJob(spark, output, run)
    views = job.watermarked(job.lines(source, BEHAVIOR), is_behavior(VIEW), size)
    job.write(traffic.page_views(views, size), "page_views")
    return job.execute()


def unique_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = HOUR,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream behavior logs and write each window's exact unique visitor count to ``visitors``."""
    job = StreamJob(spark, output, run)
    views = job.watermarked(job.lines(source, BEHAVIOR), is_behavior(VIEW), size)
    job.write(traffic.count_unique_visitors(views, size), "visitors")
    return job.execute()


def traffic_board(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = TRAFFIC_WINDOWS.size,
    slide: int = TRAFFIC_WINDOWS.slide,
    top: int = TOP_ITEMS,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream behavior logs and write each window's views, visitors and top items to ``board``.

    A window is emitted as soon as any event at or after its end arrives, and is never updated. A
    view counts only toward its open windows; if any have closed, it is also written to ``late``.
    """
    windows = SlidingWindows(size, slide)
    job = StreamJob(spark, output, run)
    steps = Stepwise(
        board.to_leaderboard_arrivals(job.lines(source, BEHAVIOR), windows),
        lambda df, _: board.advance_leaderboard(df, windows, top),
        finish=lambda open_state: board.flush_leaderboard(open_state, windows, top),
    )
    tables = {"board": board.LEADERBOARD_COLUMNS, "late": board.LATE_COLUMNS}
    job.write_steps(
        steps, Routes(when(isnull("window_end"), "late").otherwise("board"), tables)
    )
    return job.execute()


def bitmap_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
    size: int = HOUR,
    every_view: bool = False,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream behavior logs into one bitmap per window and upsert the counts into ``visitors``.

    The ``bitmaps`` table is the only state. Setting a bit is idempotent, so batches can be replayed
    safely and late views are never dropped. With ``every_view``, each view is also written to the
    ``running`` table with the running visitor count after that view.
    """
    job = StreamJob(spark, output, run)
    bitmaps = job.outputs.table("bitmaps", "window_end")
    visitors = job.outputs.table("visitors")
    slots = estimates.assign_bitmap_slots(
        filter_page_views(job.lines(source, BEHAVIOR)), size, bits, multiplier
    )
    empty_df = create_empty_df(spark, slots.schema)
    bitmaps.create_like(estimates.build_visitor_bitmaps(empty_df))
    visitors.create_like(estimates.count_bitmap_visitors(bitmaps.read(())))
    running_routes = Routes.to("running")
    if every_view:
        job.declare(estimates.running_visitor_counts(empty_df), running_routes)

    def update_bitmaps(batch_df: DataFrame, batch_id: int) -> None:
        if every_view:
            stored_bitmaps = bitmaps.read(bitmaps.partitions_of(batch_df))
            job.publish(
                estimates.running_visitor_counts(batch_df, stored_bitmaps),
                batch_id,
                running_routes,
            )
        updated_partitions = bitmaps.merge(
            estimates.build_visitor_bitmaps(batch_df), estimates.merge_bitmaps
        )
        visitors.upsert(
            estimates.count_bitmap_visitors(bitmaps.read(updated_partitions)),
            ["window_end"],
        )

    job.each_batch(slots, "bitmaps", update_bitmaps, cache=every_view)
    return job.execute()


def estimate_visitors(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = HOUR,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream approximate unique visitor counts to ``visitors``, with one sketch per window as state."""
    job = StreamJob(spark, output, run)
    is_user_view = is_behavior(VIEW) & col("user_id").isNotNull()
    views = job.watermarked(job.rows(source, BEHAVIOR.schema), is_user_view, size)
    job.write(estimates.estimate_unique_visitors(views, size), "visitors")
    return job.execute()


def user_visits(
    spark: SparkSession,
    source: str,
    output: str,
    gap: int = SESSION_GAP,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Sessionize a stream of behavior events and write each session to ``visits`` once it closes."""
    job = StreamJob(spark, output, run)
    events = job.rows(source, BEHAVIOR.schema)
    events = job.watermarked(events, col("user_id").isNotNull(), session_pane_size(gap))
    job.write_steps(
        sessionize_stream(
            events, ["user_id"], gap, behavior.session_count_aggregates()
        ),
        "visits",
    )
    return job.execute()


def windowed_means(
    spark: SparkSession,
    source: str,
    output: str,
    schema: str,
    timestamp: str,
    measure: str,
    keys: Sequence[str] = (),
    size: int = TRAFFIC_WINDOWS.size,
    slide: int = TRAFFIC_WINDOWS.slide,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream any table with the given ``schema`` and write the mean per window and key to ``means``."""
    windows = SlidingWindows(size, slide)
    job = StreamJob(spark, output, run)
    is_finite = F.abs(col(measure).cast("double")) < float("inf")
    reject_reason = when(is_finite, None).otherwise("bad_value")
    events = job.rows(source, schema, unix_seconds(timestamp), reject_reason)
    events = job.watermarked(events, pane=windows.pane)
    spans = emit_closed_spans(events, keys, windows, partial_mean_aggregates(measure))
    job.write_steps(spans.then(window_means, keys, windows, f"mean_{measure}"), "means")
    return job.execute()


def summarise_audiences(spark: SparkSession, source: Source, output: str) -> Outputs:
    """Merge behavior events into the ``audiences`` table, with a visitor sketch per category and day."""
    outputs = Outputs(spark, output)
    sketches = estimates.build_audience_sketches(read_events(spark, source, BEHAVIOR))
    outputs.table("audiences", "day").merge(sketches, estimates.merge_audiences)
    return outputs


def flag_returning_visitors(
    spark: SparkSession, source: Source, output: str
) -> Outputs:
    """Flag a load's returning daily ``visitors`` using a Bloom filter of users from earlier days.

    Each daily partition of ``seen`` stores the cumulative filter, so a load needs only the latest
    preceding partition and no historical events. Loads should arrive in date order and can be
    replayed safely.
    """
    outputs = Outputs(spark, output)
    seen_table = outputs.table("seen", "day")
    visitors_table = outputs.table("visitors", "day")
    with temporary_tables():
        visitors, metrics = materialize_with_metrics(
            traffic.get_daily_visitors(read_events(spark, source, BEHAVIOR)),
            users=approx_count_distinct("user_id"),
        )
        seen_table.create_like(
            bloom.build_filter_blocks(visitors, "user_id", "day", blocks=1)
        )
        visitors_table.create_like(visitors.withColumn("seen_before", lit(False)))
        if new_days := seen_table.partitions_of(visitors):
            days = _list_days_to_recompute(spark, new_days, seen_table.partitions)
            stored_blocks = seen_table.read(days)
            generation = bloom.select_generation(stored_blocks, metrics["users"])
            new_blocks = bloom.build_filter_blocks(
                visitors, "user_id", "day", generation
            )
            dates = lit(days).cast("array<date>")
            changed_days = days if days[0] in new_days else days[1:]
            seen_table.replace(
                bloom.accumulate_filter(
                    new_blocks.unionByName(stored_blocks), "day", dates
                ),
                changed_days,
            )
            flagged = bloom.seen_before(
                visitors, "user_id", "day", seen_table.read(days), dates
            )
            visitors_table.upsert(flagged, ["day", "user_id"])
    return outputs


def merge_item_counts(
    spark: SparkSession, source: Source, output: str, load: str
) -> Outputs:
    """Merge a named ``load`` of behavior events into ``item_counts``, unless already applied."""
    outputs = Outputs(spark, output)
    counts = outputs.table("item_counts", "day")
    if not counts.has_applied(load):
        new_counts = behavior.item_daily_counts(read_events(spark, source, BEHAVIOR))
        counts.merge(new_counts, behavior.add_daily_counts, load)
    return outputs


def _list_days_to_recompute(
    spark: SparkSession, new_days: set[str], stored_days: set[str]
) -> list[str]:
    """Return the sorted days, starting from the last stored day before the earliest new day."""
    day_column = explode(lit(sorted(new_days | stored_days))).alias("day")
    days_df = spark.range(1).select(day_column).select(unix_date(to_date("day")), "day")
    days = [day for _, day in sorted(days_df.collect())]
    return days[max(min(map(days.index, new_days)) - 1, 0) :]
