"""Jobs that apply the daily click cap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    current_timestamp,
    explode,
    isnull,
    lit,
    pmod,
    unix_seconds,
    when,
)

from shoptide.functions.time import DAY, EVENT_TIME, calendar_day, day_start, floor_div
from shoptide.operators.rows import filter_not_null
from shoptide.operators.sliding import SlidingWindows, window_counts
from shoptide.plans import ads
from shoptide.plans.ads import AD_WINDOWS, CAP_KEYS, DAILY_CAP, DROPPED, INVALID, PASSED
from shoptide.sources.feeds import AD_CLICK_ARRIVALS, AD_CLICKS
from shoptide.sources.outputs import Outputs, Routes
from shoptide.sources.readers import Source, read_events
from shoptide.streaming.clock import with_watermark
from shoptide.streaming.intake import LATE_BEFORE_COLUMN
from shoptide.streaming.job import DEFAULT_RUN_CONFIG, Run, StreamJob
from shoptide.streaming.numbering import assign_row_numbers, with_running_totals
from shoptide.streaming.sliding import emit_closed_spans

STATUSES = (PASSED, DROPPED, INVALID)

# Daily counter state must cover the day itself, one day of lateness, and any time zone offset.
COUNTER_TTL = 3 * DAY


def ad_clicks_by_province(
    spark: SparkSession,
    source: str,
    output: str,
    cap: int = DAILY_CAP,
    size: int = AD_WINDOWS.size,
    slide: int = AD_WINDOWS.slide,
    zone: str = "UTC",
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Apply the daily cap to a stream of raw ad clicks and write ``counts`` per window and province.

    Clicks are written to ``passed`` or ``dropped``, and warnings to ``blacklist``. On live input,
    clicks more than a day late go to ``late``, and clicks that pass the cap after their windows
    have started closing go to ``uncounted``.
    """
    windows = SlidingWindows(size, slide)
    job = StreamJob(spark, output, run)
    _route_capped_clicks(
        job,
        _watermark_by_day(
            job, ads.filter_valid_clicks(job.lines(source, AD_CLICKS), zone)
        ),
        cap,
    )
    passed = job.watermarked(job.follow(PASSED), pane=windows.pane, late="uncounted")
    spans = emit_closed_spans(passed, ["province"], windows)
    job.write_steps(spans.then(window_counts, ["province"], windows), "counts")
    return job.execute()


def cap_by_wall_clock(
    spark: SparkSession,
    source: str,
    output: str,
    cap: int = DAILY_CAP,
    zone: str = "UTC",
    recorded_clock: bool = False,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Apply the daily cap to a stream of typed ad clicks by processing time.

    Writes the ``passed``, ``dropped`` and ``blacklist`` tables. Counters reset at wall-clock
    midnight in ``zone``, regardless of event time. Spark checkpoints each batch's timestamp, so a
    batch replayed after midnight keeps its original day. With ``recorded_clock``, processing time
    is read from the ``processed_ms`` column to reproduce a past run.
    """
    job = StreamJob(spark, output, run)
    reject_reason = when(isnull("user_id") | isnull("ad_id"), "no_id")
    feed = AD_CLICKS
    processing_time = unix_seconds(current_timestamp())
    ttl = COUNTER_TTL
    if recorded_clock:
        feed = AD_CLICK_ARRIVALS
        processing_time = floor_div("processed_ms", 1000)
        ttl = ttl + job.wait
    clicks = job.rows(source, feed.schema, fault=reject_reason).drop(LATE_BEFORE_COLUMN)
    clicks_with_day = clicks.withColumn("day", calendar_day(processing_time, zone))
    _route_capped_clicks(
        job, with_watermark(clicks_with_day, ttl, day_start("day")), cap
    )
    return job.execute()


def track_offenders(
    spark: SparkSession,
    source: str,
    output: str,
    cap: int = DAILY_CAP,
    buckets: int = 64,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Track cap violations in a stream of typed ad clicks, with one ``offenders`` row per user.

    ``offenders`` is hash-partitioned by user into ``buckets`` partitions. The underlying
    ``offences`` table is partitioned by day, so a batch does not rewrite earlier days. Upserts
    write totals rather than increments, so replaying a batch is idempotent.
    """
    job = StreamJob(spark, output, run)
    violations_table = job.outputs.table("offences", "day")
    offenders_table = job.outputs.table("offenders", "bucket")
    bucket = pmod(F.hash("user_id"), lit(buckets))
    clicks = _watermark_by_day(
        job, ads.filter_valid_clicks(job.rows(source, AD_CLICKS.schema))
    )
    counts = clicks.groupBy(EVENT_TIME, *CAP_KEYS).agg(count("*").alias("clicks"))
    over_cap = counts.filter(col("clicks") > cap).drop(EVENT_TIME)

    def build_user_summary(violations: DataFrame) -> DataFrame:
        return ads.summarise_violations_by_user(violations, cap).withColumn(
            "bucket", bucket
        )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        if violations_table.upsert(batch_df, CAP_KEYS):
            user_violations = violations_table.read().join(
                batch_df, "user_id", "left_semi"
            )
            offenders_table.upsert(build_user_summary(user_violations), ["user_id"])

    offenders_table.create_like(build_user_summary(over_cap))
    job.each_batch(over_cap, "track", upsert_batch, "update")
    return job.execute()


def cap_stored_clicks(
    spark: SparkSession,
    source: Source,
    output: str,
    cap: int = DAILY_CAP,
    zone: str = "UTC",
) -> Outputs:
    """Apply the daily cap to stored ad clicks and write ``passed``, ``dropped`` and ``invalid``."""
    classified = ads.apply_click_cap(read_events(spark, source, AD_CLICKS), cap, zone)
    outputs = Outputs(spark, output)
    outputs.replace(classified, Routes.by_status(*STATUSES))
    return outputs


def _watermark_by_day(job: StreamJob, clicks: DataFrame) -> DataFrame:
    """Watermark clicks on ``day`` so that all counters for a day are evicted together."""
    on_time_clicks = job.on_time(clicks, grace=DAY)
    return with_watermark(
        on_time_clicks, COUNTER_TTL + job.wait, day_start("day"), job.ticks()
    )


def _route_capped_clicks(job: StreamJob, clicks: DataFrame, cap: int) -> None:
    """Route watermarked clicks by status; each key's first dropped click also goes to ``blacklist``."""
    columns_by_table = dict.fromkeys(
        STATUSES, [*clicks.drop(EVENT_TIME).columns, "click_number", "status"]
    )
    columns_by_table["blacklist"] = [*CAP_KEYS, "seq", "epoch_s", "message"]
    routes = Routes(col("table"), columns_by_table)
    blacklist_route = when(col("click_number") == cap + 1, "blacklist")

    def with_target_table(numbered_clicks: DataFrame) -> DataFrame:
        classified = numbered_clicks.withColumn("status", ads.cap_status(cap))
        target_table = explode(array("status", blacklist_route)).alias("table")
        return filter_not_null(
            classified.select("*", ads.warning_message(cap), target_table), "table"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        job.publish(
            with_target_table(assign_row_numbers(batch_df, CAP_KEYS, "click_number")),
            batch_id,
            routes,
        )

    job.declare(
        with_target_table(clicks.withColumn("click_number", col("seq"))), routes
    )
    job.each_batch(
        with_running_totals(clicks, CAP_KEYS), "cap", publish_batch, "update"
    )
