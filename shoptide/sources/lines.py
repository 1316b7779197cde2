"""Turns raw lines into typed events and back. Works on tables and on streams, without a shuffle."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    nullif,
    split,
    struct,
    when,
)

from shoptide.functions.text import parse_integer, parse_log_time, trim_ascii
from shoptide.functions.time import MAX_EPOCH_SECONDS
from shoptide.sources.feeds import REQUESTS, Feed

STATUS_ACCEPTED = "ok"

# Where each request field stands in a space-separated access log line, counted from 0.
REQUEST_FIELD_POSITIONS = {"ip": 0, "user_id": 1, "epoch_s": 3, "method": 5, "url": 6}


def parse_lines(lines: DataFrame, feed: Feed, zone: str = "UTC") -> DataFrame:
    """Give each ``(seq, line)`` a ``status`` and the feed's fields, which are null if rejected.

    The status is ``ok`` or the first fault found: ``too_few_fields``, ``bad_id``, ``bad_time``.
    ``zone`` is the time zone in which the access log writes its times.
    """
    fields = (
        _parse_access_log_fields(lines, zone)
        if feed is REQUESTS
        else _parse_csv_fields(lines, feed)
    )
    status = when(~coalesce("complete", lit(False)), "too_few_fields")
    for name, kind in feed.fields.items():
        if kind != "string" and name != "epoch_s":
            status = status.when(col(name).isNull(), "bad_id")
    status = status.when(col("epoch_s").isNull(), "bad_time").otherwise(STATUS_ACCEPTED)
    return fields.withColumn("status", status).select(
        *lines.columns,
        "status",
        *(
            when(col("status") == STATUS_ACCEPTED, col(name)).alias(name)
            for name in feed.fields
        ),
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """The typed events among parsed lines."""
    return parsed.filter(col("status") == STATUS_ACCEPTED).drop("line", "status")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """The malformed lines among parsed lines, unchanged, with the ``reason``."""
    return parsed.filter(col("status") != STATUS_ACCEPTED).select(
        "seq", "line", col("status").alias("reason")
    )


def encode_line(feed: Feed) -> Column:
    """A typed event as a comma-separated line, or null if a text in it would break the line."""
    texts = [name for name, kind in feed.fields.items() if kind == "string"]
    breaks_line = reduce(or_, (col(name).rlike(r"[,\r\n]") for name in texts))
    values = (coalesce(col(name).cast("string"), lit("")) for name in feed.fields)
    return when(breaks_line, None).otherwise(concat_ws(",", *values))


def _parse_csv_fields(lines: DataFrame, feed: Feed) -> DataFrame:
    count = len(feed.fields)
    values = {}
    for position, (name, kind) in enumerate(feed.fields.items()):
        text = get("parts", position)
        values[name] = (
            trim_ascii(text) if kind == "string" else parse_integer(text, kind)
        )
    parts = _with_columns_no_pushdown(lines, parts=split("line", ",", count + 1))
    fields = _with_columns_no_pushdown(
        parts, complete=array_size("parts") >= count, **values
    )
    if "tx_id" in feed.fields:
        fields = fields.withColumn("tx_id", nullif("tx_id", lit("")))
    time = col("epoch_s")
    return fields.withColumn("epoch_s", when(time.between(0, MAX_EPOCH_SECONDS), time))


def _parse_access_log_fields(lines: DataFrame, zone: str) -> DataFrame:
    limit = max(REQUEST_FIELD_POSITIONS.values()) + 2
    texts = _with_columns_no_pushdown(
        lines, parts=split("line", " ", limit)
    ).withColumns(
        {
            name: trim_ascii(get("parts", place))
            for name, place in REQUEST_FIELD_POSITIONS.items()
        }
    )
    return _with_columns_no_pushdown(
        texts.withColumnRenamed("epoch_s", "time"),
        complete=col("url") != "",
        epoch_s=parse_log_time(col("time"), zone),
    )


def _with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a one-row generator.

    A filter on a plain projection is pushed below it with the expressions copied in, so that
    every line would be split once per condition. Filters stay above a generator.
    """
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", inline(array(record)))
