"""Jobs that rank items and URLs over sliding windows."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from shoptide.functions.time import DAY, HOUR, calendar_day, floor_to, midnight
from shoptide.operators.ranking import window_top_n
from shoptide.operators.sliding import SlidingWindows, split_spans, window_counts
from shoptide.plans import items, urls
from shoptide.plans.behavior import VIEW, is_behavior
from shoptide.plans.items import ITEM_WINDOWS, TOP_ITEMS
from shoptide.plans.urls import (
    WATERMARK_DELAY_SECONDS,
    ALLOWED_LATENESS_SECONDS,
    TOP_URLS,
    URL_WINDOWS,
)
from shoptide.sources.feeds import BEHAVIOR, REQUESTS
from shoptide.sources.outputs import Outputs
from shoptide.sources.readers import Source, read_events
from shoptide.sources.tables import create_empty_df
from shoptide.streaming.job import DEFAULT_RUN_CONFIG, Run, StreamJob
from shoptide.streaming.sliding import emit_closed_spans, aggregate_panes


def hot_items(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    top: int = TOP_ITEMS,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream behavior logs and write each window's most viewed items to ``rankings`` and ``reports``."""
    job = StreamJob(spark, output, run)
    events = job.lines(source, BEHAVIOR)
    windows = SlidingWindows(size, slide)
    return _rank_closed_windows(
        job, events, "item_id", windows, top, items.item_report, is_behavior(VIEW)
    )


def hot_urls(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = URL_WINDOWS.size,
    slide: int = URL_WINDOWS.slide,
    top: int = TOP_URLS,
    zone: str = "UTC",
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream access logs and write each window's most requested URLs to ``rankings`` and ``reports``.

    Each window is ranked once. In live mode, this happens after a 10-second watermark delay plus
    60 seconds of allowed lateness.
    """
    job = StreamJob(
        spark, output, run, live_wait=WATERMARK_DELAY_SECONDS + ALLOWED_LATENESS_SECONDS
    )
    requests = job.lines(source, REQUESTS, zone=zone)
    return _rank_closed_windows(
        job, requests, "url", SlidingWindows(size, slide), top, urls.url_report
    )


def serve_hot_urls(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = URL_WINDOWS.size,
    slide: int = URL_WINDOWS.slide,
    top: int = TOP_URLS,
    partition_seconds: int = HOUR,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Incrementally update the ``rankings`` table, including open windows and late requests.

    ``revision`` is the ID of the batch that last wrote a row. Each partition covers
    ``partition_seconds`` of window end times, and a batch rewrites the partitions its requests
    affect. In live mode, a request is accepted until 70 seconds after its last window ends.
    """
    windows = SlidingWindows(size, slide)
    if partition_seconds < size:
        raise ValueError("A partition must be at least as long as a window.")
    job = StreamJob(
        spark,
        output,
        run,
        live_wait=size + WATERMARK_DELAY_SECONDS + ALLOWED_LATENESS_SECONDS,
    )
    panes, rankings = (
        job.outputs.table(name, "period") for name in ("panes", "rankings")
    )
    requests = job.watermarked(job.lines(source, REQUESTS), pane=windows.pane)
    counts = aggregate_panes(requests, ["url"], windows).drop("window")

    def rank_spans(spans: DataFrame, batch_id: int) -> DataFrame:
        return window_top_n(spans, "url", windows, top).withColumns(
            {
                "revision": lit(batch_id).cast("long"),
                "period": floor_to("window_end", partition_seconds),
            }
        )

    def update_rankings(batch_df: DataFrame, batch_id: int) -> None:
        first_end, stop_end = batch_df.agg(
            F.min("first_end"), F.max("stop_end")
        ).first()
        if first_end is None:
            return
        periods = panes.upsert(batch_df, ["url", "first_end", "stop_end"])
        affected_windows = window_counts(_sum_across_urls(batch_df), [], windows)
        # A pane affects windows in its own period and, at most, the next one.
        affected_periods = _with_adjacent_periods(periods, partition_seconds)
        spans = panes.read(_with_adjacent_periods(affected_periods, -partition_seconds))
        spans = split_spans(split_spans(spans, first_end)[1], stop_end)[0]
        updated = rank_spans(spans, batch_id).join(
            affected_windows, "window_end", "left_semi"
        )
        unchanged = rankings.read(affected_periods).join(
            affected_windows, "window_end", "left_anti"
        )
        rankings.replace(updated.unionByName(unchanged), affected_periods)

    rankings.create_like(rank_spans(create_empty_df(spark, counts.schema), 0))
    by_period = counts.withColumn("period", floor_to("first_end", partition_seconds))
    job.each_batch(by_period, "serve", update_rankings, "update")
    return job.execute()


def backfill_hot_items(
    spark: SparkSession,
    source: Source,
    output: str,
    days: Sequence[date] = (),
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    top: int = TOP_ITEMS,
) -> Outputs:
    """Recompute the ``rankings`` table from stored events, in full or for the given UTC days."""
    events = read_events(spark, source, BEHAVIOR)
    if days:
        day_starts = map(midnight, days)
        day_filters = (
            col("epoch_s").between(start - size, start + DAY) for start in day_starts
        )
        events = events.filter(reduce(or_, day_filters))
    ranking = items.hot_items(events, SlidingWindows(size, slide), top)
    outputs = Outputs(spark, output)
    by_day = ranking.withColumn("day", calendar_day("window_end"))
    outputs.table("rankings", "day").replace(by_day, [str(day) for day in days] or None)
    return outputs


def write_item_reports(
    spark: SparkSession,
    source: Source,
    output: str,
    size: int = ITEM_WINDOWS.size,
    slide: int = ITEM_WINDOWS.slide,
    top: int = TOP_ITEMS,
) -> Outputs:
    """Rank items from stored events and write the ``reports`` table and ``text`` files."""
    ranking = items.hot_items(
        read_events(spark, source, BEHAVIOR), SlidingWindows(size, slide), top
    )
    outputs = Outputs(spark, output)
    outputs.table("reports").replace(items.item_report(ranking))
    outputs.table("text", file_format="text").replace(
        _format_reports(outputs.read("reports"))
    )
    return outputs


def _rank_closed_windows(
    job: StreamJob,
    events: DataFrame,
    key: str,
    windows: SlidingWindows,
    top: int,
    build_report: Callable[[DataFrame], DataFrame],
    event_filter: Column | None = None,
) -> Outputs:
    def write_reports(batch_id: int) -> None:
        reports = build_report(job.outputs.read_batch("rankings", batch_id))
        job.outputs.append_text_once(batch_id, _format_reports(reports), "reports")

    spans = emit_closed_spans(
        job.watermarked(events, event_filter, windows.pane), [key], windows
    )
    job.write_steps(
        spans.then(window_top_n, key, windows, top), "rankings", after=write_reports
    )
    return job.execute()


def _format_reports(reports: DataFrame) -> DataFrame:
    """Sort reports by window end within each output file and append a blank line to each report."""
    ordered = reports.sortWithinPartitions("window_end")
    return ordered.select(concat("report", lit("\n")).alias("value"))


def _with_adjacent_periods(periods: set[str], step: int) -> set[str]:
    return periods | {str(int(period) + step) for period in periods}


def _sum_across_urls(spans: DataFrame) -> DataFrame:
    return spans.groupBy("first_end", "stop_end").agg(F.sum("cnt").alias("cnt"))
