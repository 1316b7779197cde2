"""Versioned Parquet tables with atomic overwrite, merge and upsert.

Overwriting Parquet in place loses data if the writer fails and exposes partial results to readers.
Instead, each write goes to a new directory and then commits a small JSON manifest listing the
table's data directories::

    data/write=<id>/day=2024-03-04/part-*.parquet
    _versions/0000000007.json

Unaffected partitions are not rewritten. Concurrent writers are not supported.
"""

import json
from collections import deque
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StringType, StructField, StructType

from shoptide.session import cached
from shoptide.sources.files import Folder

VERSIONS_DIR = "_versions"
UNPARTITIONED = ""

# A long-running writer deletes its own files once they are this many versions out of date.
VERSIONS_KEPT = 100


@dataclass
class _Version:
    number: int = -1
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    file_format: str = "parquet"
    writes: dict[str, list[str]] = field(default_factory=dict)
    applied: list[str] = field(default_factory=list)

    @property
    def in_use(self) -> set[str]:
        return {
            write_dir for write_dirs in self.writes.values() for write_dir in write_dirs
        }


class Table:
    """A versioned table at ``path``, optionally partitioned by a non-null date or integer column.

    Partitions are identified by their string values, such as ``"2024-03-04"``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._version = self._latest_version()
        self._recent: deque[set[str]] = deque()
        self.partition_by = partition_by or self._version.partition_by
        self.file_format = file_format or self._version.file_format
        if self.exists and self.partition_by != self._version.partition_by:
            raise ValueError(f"{path} is split by {self._version.partition_by}.")

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self._version.number >= 0

    @property
    def partitions(self) -> set[str]:
        """The non-empty partitions."""
        return set(self._version.writes)

    def has_applied(self, load: str) -> bool:
        """Return whether this ``load`` ID has been committed since the last full overwrite."""
        return load in self._version.applied

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the data directories of the table or ``partitions``, readable as plain Parquet."""
        return [
            self.folder / self._leaf(write_dir, partition)
            for partition, write_dirs in self._version.writes.items()
            if partitions is None or partition in partitions
            for write_dir in write_dirs
        ]

    def unused_folders(self) -> list[str]:
        """List the directories of superseded and failed writes for a retention policy to expire."""
        all_dirs = {f"data/{name}" for name in self.folder.names("data")}
        return sorted(
            self.folder / write_dir for write_dir in all_dirs - self._version.in_use
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table as of the latest version this instance has loaded or committed."""
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.folder.path}.")
        schema = StructType.fromJson(self._version.schema)
        read_schema = StructType([*schema, StructField("write", StringType())])
        reader = self.spark.read.schema(read_schema).option(
            "basePath", self.folder / "data"
        )
        folders = self.folders(partitions)
        df = (
            reader.load(folders, self.file_format)
            if folders
            else create_empty_df(self.spark, schema)
        )
        return df.select(*schema.names)

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values in ``df``.

        Uses an observed metric to avoid a shuffle, so the same stage can also populate a cache.
        """
        if not self.partition_by:
            return {UNPARTITIONED}
        observation = Observation()
        values_df = df.select(self.partition_by)
        distinct_values = (
            collect_set(self.partition_by).cast("array<string>").alias("names")
        )
        values_df.observe(observation, distinct_values).write.save(
            format="noop", mode="append"
        )
        return set(observation.get["names"])

    def create_like(self, df: DataFrame) -> None:
        """Create an empty table with the schema of ``df`` if the table does not exist."""
        if not self.exists:
            self._commit(df.schema, None, None, None)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        load: str | None = None,
    ) -> None:
        """Overwrite the table with ``df``, or only ``partitions`` with their matching rows."""
        if partitions is not None and self.partition_by:
            df = df.filter(col(self.partition_by).cast("string").isin(list(partitions)))
        self._commit(df.schema, self._write(df), partitions, load)

    def append(self, df: DataFrame, load: str | None = None) -> None:
        """Append ``df`` without rewriting existing data."""
        self._commit(df.schema, self._write(df), replaced=(), load=load)

    def insert_new(self, df: DataFrame) -> None:
        """Append the distinct rows of ``df`` not yet stored, without rewriting existing data."""
        if self.exists:
            new_df = df.subtract(self.read(self.partitions_of(df)).select(*df.columns))
        else:
            new_df = df.distinct()
        self.append(new_df)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: str | None = None,
    ) -> set[str]:
        """Overwrite the affected partitions with ``merge_fn(existing_df, df)`` and return them."""
        if not self._version.writes:
            self.append(df, load)
            return self.partitions
        with cached(df):
            affected_partitions = self.partitions_of(df)
            merged_df = merge_fn(self.read(affected_partitions), df)
            self._commit(
                merged_df.schema, self._write(merged_df), affected_partitions, load
            )
        return affected_partitions

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> set[str]:
        """Upsert ``df``, replacing all existing rows with the same non-null ``keys``."""

        def apply_updates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return updates_df.unionByName(
                existing_df.join(updates_df, list(keys), "left_anti")
            )

        return self.merge(df, apply_updates)

    def adopt(
        self, schema: StructType, move_files: Callable[[str], None] | None
    ) -> None:
        """Overwrite the table with files that ``move_files`` moves to a given relative path."""
        write_dir = self.folder.new_name("data/write=") if move_files else None
        if move_files:
            move_files(write_dir)
        self._commit(schema, write_dir, None, None)

    def _write(self, df: DataFrame) -> str:
        write_dir = self.folder.new_name("data/write=")
        if self.partition_by:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.hint("rebalance", self.partition_by)
        df.write.save(
            self.folder / write_dir, self.file_format, partitionBy=self.partition_by
        )
        return write_dir

    def _commit(
        self,
        schema: StructType,
        write_dir: str | None,
        replaced: Collection[str] | None,
        load: str | None,
    ) -> None:
        base = _Version() if replaced is None else self._version
        writes = {
            part: list(dirs)
            for part, dirs in base.writes.items()
            if part not in replaced
        }
        for partition in self._partitions_in(write_dir) if write_dir else ():
            writes.setdefault(partition, []).append(write_dir)
        applied_loads = [*base.applied, load] if load else base.applied
        version_number = self._version.number + 1
        layout = schema.jsonValue(), self.partition_by, self.file_format
        version = _Version(version_number, *layout, writes, applied_loads)
        manifest_path = f"{VERSIONS_DIR}/{version_number:010d}.json"
        self.folder.write_text(manifest_path, json.dumps(asdict(version)))
        self._version = version

        self._recent.append({*version.in_use, manifest_path, write_dir} - {None})
        if len(self._recent) > VERSIONS_KEPT:
            for expired_path in self._recent.popleft() - self._recent[0]:
                self.folder.discard(expired_path)

    def _partitions_in(self, write_dir: str) -> list[str]:
        if not self.partition_by:
            return [UNPARTITIONED]
        return [name.partition("=")[2] for name in self.folder.names(write_dir)]

    def _leaf(self, write_dir: str, partition: str) -> str:
        return (
            f"{write_dir}/{self.partition_by}={partition}"
            if self.partition_by
            else write_dir
        )

    def _latest_version(self) -> _Version:
        manifests = self.folder.names(VERSIONS_DIR)
        if not manifests:
            return _Version()
        return _Version(
            **json.loads(self.folder.read_text(f"{VERSIONS_DIR}/{manifests[-1]}"))
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = (lit(None).cast(column.dataType).alias(column.name) for column in schema)
    return spark.range(1).select(*columns).limit(0)
