"""Data quality checks for input feeds: malformed lines, duplicates and late events."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from shoptide.functions.time import calendar_day
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.timeline import Timeline
from shoptide.sources.feeds import Feed
from shoptide.sources.lines import STATUS_ACCEPTED, parse_lines


def build_feed_quality_report(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return one row with a raw feed's accepted, rejected and duplicate counts and a ``passed`` flag.

    Lines are deduplicated first so that each distinct line is parsed only once.
    """
    distinct_lines = lines.groupBy("line").agg(
        F.min("seq").alias("seq"), count("*").alias("copies")
    )
    is_accepted = col("status") == STATUS_ACCEPTED
    occurrences = col("copies")
    counts = {
        "accepted": when(is_accepted, occurrences),
        "rejected": when(~is_accepted, occurrences),
        "repeated": when(col("line").isNotNull(), occurrences - 1),
    }
    report = parse_lines(distinct_lines, feed).agg(
        lit(feed.lines_table).alias("feed"),
        *(coalesce(F.sum(value), lit(0)).alias(name) for name, value in counts.items()),
        F.min(when(~is_accepted, col("seq"))).alias("first_rejected_seq"),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
    )
    return report.withColumn("passed", col("rejected") == 0)


def union_feed_arrivals(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union named feeds into ``(feed, seq, epoch_s, day)``, dropping rows with a null timestamp."""
    return union(
        filter_not_null(df, "epoch_s").select(
            lit(name).alias("feed"),
            "seq",
            "epoch_s",
            calendar_day("epoch_s").alias("day"),
        )
        for name, df in feeds.items()
    )


def find_out_of_order_events(
    arrivals: DataFrame, watermark_delays: Mapping[str, int]
) -> DataFrame:
    """Return out-of-order events with their lag, flagged ``late`` if it exceeds the watermark delay.

    Feeds missing from ``watermark_delays`` default to a delay of zero.
    """
    with_max_event_time = (
        Timeline.of(arrivals, ["feed"], ["seq"])
        .running_max("clock", col("epoch_s"))
        .rows
    )
    delay = coalesce(
        *(
            when(col("feed") == feed, seconds)
            for feed, seconds in watermark_delays.items()
        ),
        lit(0),
    )
    lag = col("clock") - col("epoch_s")
    return (
        with_max_event_time.filter(lag > 0)
        .withColumns({"lag_s": lag, "late": lag > delay})
        .drop("clock")
    )


def summarize_out_of_order_events(
    arrivals: DataFrame, out_of_order_events: DataFrame
) -> DataFrame:
    """Compute total, out-of-order and late event counts and the maximum lag per feed and day."""
    totals = arrivals.groupBy("feed", "day").agg(count("*").alias("row_count"))
    out_of_order_stats = out_of_order_events.groupBy("feed", "day").agg(
        count("*").alias("out_of_order"),
        count_if("late").alias("late"),
        F.max("lag_s").alias("max_lag_s"),
    )
    return totals.join(out_of_order_stats, ["feed", "day"], "left").fillna(0)
