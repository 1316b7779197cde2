"""Configures and starts a set of streaming queries, then awaits their termination."""

import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptide.session import (
    SMALL_PARTITION_SETTINGS,
    is_local_mode,
    session_settings,
    choose_partition_count,
)

BYTES_PER_TASK = 32 * 2**20

# These apply unless overridden in the session config.
STREAM_DEFAULTS = {
    **SMALL_PARTITION_SETTINGS,
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Merges a hot key's rows into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # With an isolated class loader, each query would recompile all of its generated code.
    "spark.sql.artifact.isolation.enabled": "false",
}

# On a local disk, the default checkpoint file manager spawns a shell command for every rename.
LOCAL_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

# A query copies the session's settings on start, so starts must be serialized across threads.
_start_lock = threading.Lock()


class QuerySpec(NamedTuple):
    """A streaming query that is ready to start."""

    writer: DataStreamWriter
    mode: str
    checkpoint: str


def build_stream_settings(
    spark: SparkSession, on_local_disk: bool, input_bytes: int | None
) -> dict[str, object]:
    """Build a job's Spark settings, using fewer state partitions for small input or local mode."""
    defaults = STREAM_DEFAULTS | (LOCAL_DISK_DEFAULTS if on_local_disk else {})
    settings = {name: spark.conf.get(name, value) for name, value in defaults.items()}
    if input_bytes is not None or is_local_mode(spark):
        num_partitions = choose_partition_count(
            spark, (input_bytes or 0) / BYTES_PER_TASK
        )
        settings["spark.sql.shuffle.partitions"] = num_partitions
    return settings


def run_available_now(
    spark: SparkSession, queries: Sequence[QuerySpec], settings: Mapping[str, object]
) -> None:
    """Run ``queries`` concurrently until each has processed all currently available input."""
    with _start_queries(spark, queries, settings, availableNow=True) as active_queries:
        for query in active_queries:
            query.awaitTermination()


def run_on_interval(
    spark: SparkSession,
    queries: Sequence[QuerySpec],
    settings: Mapping[str, object],
    trigger_seconds: int,
) -> None:
    """Trigger ``queries`` every ``trigger_seconds`` until one of them is stopped or fails."""
    with _start_queries(
        spark, queries, settings, processingTime=f"{trigger_seconds} seconds"
    ) as active_queries:
        while not any(query.awaitTermination(1) for query in active_queries):
            pass


@contextmanager
def _start_queries(
    spark: SparkSession,
    queries: Sequence[QuerySpec],
    settings: Mapping[str, object],
    **trigger,
) -> Iterator[list[StreamingQuery]]:
    active_queries = []
    try:
        for writer, mode, checkpoint in queries:
            # No-data micro-batches can only emit results in append mode.
            no_data_settings = {
                "spark.sql.streaming.noDataMicroBatches.enabled": mode == "append"
            }
            configured_writer = writer.outputMode(mode).trigger(**trigger)
            with _start_lock, session_settings(spark, {**settings, **no_data_settings}):
                active_queries.append(
                    configured_writer.start(checkpointLocation=checkpoint)
                )
        yield active_queries
    finally:
        for query in active_queries:
            query.stop()
