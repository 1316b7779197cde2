"""Spark session setup and materialization of intermediate results to shared storage."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from shoptide.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Spans and timelines are highly compressible. With the default 1 MB minimum partition size, AQE
# would coalesce them into a single task even though they expand to many rows.
SMALL_PARTITION_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}

SESSION_DEFAULTS = {
    **SMALL_PARTITION_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Locations of the tables this process materialized, and the tables in the current temporary scope.
_materialized_locations: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = (
    WeakKeyDictionary()
)
_temporary_tables: ContextVar[list[DataFrame] | None] = ContextVar(
    "temporary", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("shoptide").config(
        map={**SESSION_DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, preferring the AQE initial count if set."""
    adaptive = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(adaptive or spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(spark: SparkSession, needed: float) -> int:
    """Choose a partition count for a stage that Spark does not coalesce.

    Uses ``needed``, raised to at least one per core and capped at the shuffle partition count.
    """
    return min(
        get_shuffle_partitions(spark),
        max(spark.sparkContext.defaultParallelism, math.ceil(needed)),
    )


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        folder = "file://" + tempfile.mkdtemp(prefix="shoptide-")
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique path under the shared directory and delete it on exit."""
    folder = Folder(spark, get_shared_folder(spark))
    name = folder.new_name(f"{purpose}-")
    try:
        yield folder / name
    finally:
        folder.discard(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the context. Partitions lost by an executor are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame, split_by: str | None = None) -> DataFrame:
    """Eagerly write ``rows`` to the shared directory to truncate lineage and survive executor loss.

    Reading the files back gives accurate size statistics. ``checkpoint()`` keeps the planner's
    estimate, which every join multiplies, so in a loop big-integer arithmetic dominates planning.
    Set ``split_by`` to the last column to enable partition pruning for filters on it.
    """
    spark = rows.sparkSession
    folder = Folder(spark, get_shared_folder(spark))
    name = folder.new_name("rows-")
    rows.write.parquet(folder / name, partitionBy=split_by)
    table = spark.read.schema(rows.schema).parquet(folder / name)
    _materialized_locations[table] = folder, name
    if (scoped_tables := _temporary_tables.get()) is not None:
        scoped_tables.append(table)
    return table


def release_materialized(*tables: DataFrame) -> None:
    """Delete the files :func:`materialize` wrote for ``tables``, ignoring other DataFrames."""
    for table in tables:
        if table in _materialized_locations:
            folder, name = _materialized_locations.pop(table)
            folder.discard(name)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track the tables materialized within the context and release them on exit."""
    tables: list[DataFrame] = []
    token = _temporary_tables.set(tables)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        release_materialized(*tables)


def materialize_result(func: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize ``func(*args)`` and release its intermediate tables."""
    outer_tables = _temporary_tables.get()
    with temporary_tables():
        result_df = func(*args)
        _temporary_tables.set(outer_tables)
        return materialize(result_df)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute global ``aggregates`` in the same pass."""
    observation = Observation()
    observed_df = rows.observe(
        observation, *(agg.alias(name) for name, agg in aggregates.items())
    )
    return materialize(observed_df), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    rows, metrics = materialize_with_metrics(rows, rows_written=count(lit(1)))
    return rows, metrics["rows_written"]
