"""Batch and streaming readers for feeds.

A source is specified as a single string:

* ``/data/login_lines.parquet``: a Parquet file or directory; raw feeds contain ``(seq, line)``.
* ``text:/landing/logins``: a directory of text files, one record per line.
* ``kafka://broker:9092/logins?group=alerts``: a Kafka topic; see :mod:`shoptide.sources.topics`.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    unix_millis,
)

from shoptide.session import materialize
from shoptide.sources.feeds import LINE_SCHEMA, Feed
from shoptide.sources.lines import filter_accepted, parse_lines

TEXT_PREFIX = "text:"

# Batch jobs accept either a source string or a DataFrame.
Source = str | DataFrame

# Metadata column identifying a line's input split: file modification time, path and start offset.
SPLIT_COLUMN = "_split"


def table_path(base_dir: str, table_name: str) -> str:
    """Return the Parquet path for ``table_name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{table_name}.parquet"


def read_events(spark: SparkSession, source: Source, feed: Feed) -> DataFrame:
    """Read a Parquet table using the feed's schema. A DataFrame source is returned unchanged."""
    return (
        spark.read.schema(feed.schema).parquet(source)
        if isinstance(source, str)
        else source
    )


def read_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Read ``(seq, line)`` rows from Parquet or text files. A DataFrame source is returned unchanged."""
    if not isinstance(source, str):
        return source
    if source.startswith(TEXT_PREFIX):
        reader = spark.read.option("recursiveFileLookup", True)
        return number_lines(
            _with_split_metadata(
                reader.text(source.removeprefix(TEXT_PREFIX), lineSep="\n")
            )
        )
    return spark.read.schema(LINE_SCHEMA).parquet(source)


def read_stored_events(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """Read the feed's typed event table from ``base_dir``."""
    return read_events(spark, table_path(base_dir, feed.table), feed)


def read_parsed_events(spark: SparkSession, base_dir: str, feed: Feed) -> DataFrame:
    """Parse the feed's raw table in ``base_dir`` and return the well-formed events."""
    return filter_accepted(
        parse_lines(read_lines(spark, table_path(base_dir, feed.lines_table)), feed)
    )


def stream_files(
    spark: SparkSession,
    source: str,
    schema: str = LINE_SCHEMA,
    files_per_batch: int | None = None,
    modified_after_ms: int | None = None,
) -> DataFrame:
    """Stream a Parquet table or a directory of text files in order of file modification time.

    Text sources yield ``(seq, line, _split)`` with a null ``seq``, for :func:`number_lines` to populate.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    is_text = source.startswith(TEXT_PREFIX)
    if is_text:
        stream_df = reader.text(
            _to_glob_pattern(source.removeprefix(TEXT_PREFIX)), lineSep="\n"
        )
    else:
        stream_df = reader.schema(schema).parquet(_to_glob_pattern(source))
    if modified_after_ms is not None:
        stream_df = stream_df.filter(_file_modified_ms() > modified_after_ms)
    return _with_split_metadata(stream_df) if is_text else stream_df


def number_lines(lines_df: DataFrame, after: int = 0) -> DataFrame:
    """Assign text lines consecutive ``seq`` values starting at ``after + 1``, and drop ``_split``.

    Lines are ordered by file modification time, file path, then position in the file. Files of any
    size can be read in parallel. ``lines_df`` must not have been shuffled since it was read.
    """
    # Generated IDs depend on how the files are partitioned, so materialize them before using them twice.
    indexed_df = materialize(lines_df.withColumn("seq", monotonically_increasing_id()))
    # IDs are consecutive within an input split, so one offset per split is enough to number every line.
    split_end_seq = after + F.sum("lines").over(Window.orderBy(SPLIT_COLUMN))
    offsets_df = (
        indexed_df.groupBy(SPLIT_COLUMN)
        .agg(count("*").alias("lines"), F.max("seq").alias("last_position"))
        .select(SPLIT_COLUMN, (split_end_seq - col("last_position")).alias("shift"))
    )
    joined_df = indexed_df.join(broadcast(offsets_df), SPLIT_COLUMN)
    return joined_df.withColumn("seq", col("seq") + col("shift")).drop(
        SPLIT_COLUMN, "shift"
    )


def _to_glob_pattern(path: str) -> str:
    """Convert a file path to a glob, since the streaming file source rejects single-file paths."""
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{{{name}}}" if "." in name.strip(".") else path


def _with_split_metadata(text_df: DataFrame) -> DataFrame:
    split_metadata = struct(
        _file_modified_ms(), "_metadata.file_path", "_metadata.file_block_start"
    )
    return text_df.select(lit(None).cast("long"), "value", split_metadata).toDF(
        "seq", "line", SPLIT_COLUMN
    )


def _file_modified_ms() -> Column:
    return unix_millis("_metadata.file_modification_time")
