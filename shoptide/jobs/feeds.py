"""Jobs that ingest, validate and publish feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shoptide.functions.time import calendar_day
from shoptide.jobs.logins import LOGIN_WATERMARK_DELAY
from shoptide.operators.rows import filter_not_null, union
from shoptide.plans import quality
from shoptide.session import cached
from shoptide.sources.feeds import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    ORDERS,
    RECEIPTS,
    TEXT_FEEDS,
)
from shoptide.sources.lines import (
    STATUS_ACCEPTED,
    filter_accepted,
    encode_line,
    parse_lines,
    filter_rejected,
)
from shoptide.sources.outputs import Outputs, Routes
from shoptide.sources.readers import (
    TEXT_PREFIX,
    Source,
    read_parsed_events,
    read_events,
    read_lines,
    read_stored_events,
    table_path,
)
from shoptide.sources.topics import KAFKA_PREFIX, Topic


class MalformedFeedError(ValueError):
    """Raised in strict mode when a feed contains a malformed line."""


def ingest(
    spark: SparkSession,
    source: Source,
    output: str,
    feed: str,
    zone: str = "UTC",
    strict: bool = False,
) -> Outputs:
    """Parse a raw feed into the ``events`` and ``rejects`` tables.

    ``feed`` is the name of the feed's raw lines table. In ``strict`` mode, a malformed line raises
    an error and nothing is written.
    """
    feed_spec = TEXT_FEEDS[feed]
    parsed = parse_lines(read_lines(spark, source), feed_spec, zone)
    if strict and (first_reject := filter_rejected(parsed).orderBy("seq").first()):
        raise MalformedFeedError(
            f"{feed}: {first_reject.reason} in the line with seq {first_reject.seq}"
        )
    routes = Routes(
        when(col("reason") == STATUS_ACCEPTED, "events").otherwise("rejects"),
        {"events": ["seq", *feed_spec.fields], "rejects": ["seq", "line", "reason"]},
    )
    outputs = Outputs(spark, output)
    outputs.replace(parsed.withColumnRenamed("status", "reason"), routes)
    return outputs


def validate_feeds(
    spark: SparkSession, folder: str, output: str, strict: bool = False
) -> Outputs:
    """Validate the six raw feeds in a folder, write a ``report``, and publish those that pass.

    In ``strict`` mode, the job then raises an error listing each failed feed's first malformed line.
    """
    outputs = Outputs(spark, output)
    outputs.table("report").replace(
        union(
            quality.build_feed_quality_report(
                read_lines(spark, table_path(folder, name)), feed
            )
            for name, feed in TEXT_FEEDS.items()
        )
    )
    failures = []
    for result in sorted(outputs.read("report").collect()):
        feed = TEXT_FEEDS[result.feed]
        if result.passed:
            outputs.table(feed.table).replace(read_parsed_events(spark, folder, feed))
        else:
            failures.append(
                f"{result.feed}: first bad line has seq {result.first_rejected_seq}"
            )
    if strict and failures:
        raise MalformedFeedError("; ".join(failures))
    return outputs


def publish_behavior(
    spark: SparkSession, source: Source, destination: str, output: str
) -> Outputs:
    """Publish behavior events as lines to a Kafka topic or text folder, with at-least-once delivery.

    Rows that cannot be serialized as a line go to the ``quarantine`` table instead.
    """
    encoded = read_events(spark, source, BEHAVIOR).withColumn(
        "value", encode_line(BEHAVIOR)
    )
    outputs = Outputs(spark, output)
    unencodable = encoded.filter(col("value").isNull()).drop("value")
    outputs.table("quarantine").replace(
        unencodable.withColumn("reason", lit("separator_in_text"))
    )
    records = filter_not_null(encoded, "value").select("value")
    if destination.startswith(KAFKA_PREFIX):
        Topic.at(destination).publish(records)
    else:
        records.write.mode("append").text(destination.removeprefix(TEXT_PREFIX))
    return outputs


def seed_history(spark: SparkSession, source: Source, output: str) -> Outputs:
    """Insert typed behavior events into the ``history`` table, skipping duplicates."""
    outputs = Outputs(spark, output)
    _add_to_history(
        outputs, filter_not_null(read_events(spark, source, BEHAVIOR), "epoch_s")
    )
    return outputs


def merge_into_history(spark: SparkSession, source: Source, output: str) -> Outputs:
    """Merge newly landed behavior lines into ``history``, routing malformed lines to ``quarantine``.

    Only the day partitions present in the load are read, and no existing files are rewritten.
    """
    outputs = Outputs(spark, output)
    parsed = parse_lines(read_lines(spark, source), BEHAVIOR)
    # Keep the raw text only for malformed lines; it would otherwise dominate the cache.
    malformed_line = when(col("status") != STATUS_ACCEPTED, col("line"))
    with cached(parsed.withColumn("line", malformed_line)) as batch_df:
        # Write history first so that the scan for its day partitions also populates the cache.
        _add_to_history(outputs, filter_accepted(batch_df))
        outputs.table("quarantine").insert_new(filter_rejected(batch_df))
    return outputs


def audit_lateness(spark: SparkSession, folder: str, output: str) -> Outputs:
    """Compare event lateness in a folder of typed feeds with the live jobs' watermark delays.

    Writes a ``summary`` per feed and day, and routes out-of-order rows to ``late`` or ``tolerated``.
    """
    feeds = (BEHAVIOR, AD_CLICKS, LOGINS, ORDERS, RECEIPTS)
    arrivals = quality.union_feed_arrivals(
        {feed.table: read_stored_events(spark, folder, feed) for feed in feeds}
    )
    out_of_order = quality.find_out_of_order_events(
        arrivals, {LOGINS.table: LOGIN_WATERMARK_DELAY}
    )
    outputs = Outputs(spark, output)
    outputs.replace(out_of_order, Routes.split(col("late"), "late", "tolerated"))
    summary = quality.summarize_out_of_order_events(
        arrivals, outputs.read("late", "tolerated")
    )
    outputs.table("summary").replace(summary)
    return outputs


def _add_to_history(outputs: Outputs, events: DataFrame) -> None:
    history = outputs.table("history", partition_by="day")
    history.insert_new(
        events.select(*BEHAVIOR.fields, calendar_day("epoch_s").alias("day"))
    )
