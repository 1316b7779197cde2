"""A job's output directory, with one named table per result type."""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from shoptide.session import session_settings
from shoptide.sources.files import Folder
from shoptide.sources.readers import stream_files
from shoptide.sources.tables import VERSIONS_DIR, Table

LAYOUT_FILE = "_layout.json"


@dataclass(frozen=True)
class Routes:
    """Routes each row to the table named by the ``target`` expression.

    ``tables`` maps each table name to its columns, or to ``None`` for all columns.
    """

    target: Column
    tables: Mapping[str, Sequence[str] | None]

    @classmethod
    def to(cls, name: str) -> "Routes":
        """Route all rows to the table ``name``."""
        return cls(lit(name), {name: None})

    @classmethod
    def split(cls, condition: Column, then: str, otherwise: str) -> "Routes":
        """Route rows to one of two tables based on ``condition``."""
        return cls(
            when(condition, then).otherwise(otherwise), dict.fromkeys([then, otherwise])
        )

    @classmethod
    def by_status(cls, *statuses: str) -> "Routes":
        """Route each row to the table named by its ``status``."""
        return cls(col("status"), dict.fromkeys(statuses))

    def schemas(self, df: DataFrame) -> dict[str, StructType]:
        """Derive each target table's schema from ``df``."""
        return {
            name: StructType([df.schema[column] for column in columns or df.columns])
            for name, columns in self.tables.items()
        }


class Outputs:
    """The output tables under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def table(
        self, name: str, partition_by: str | None = None, file_format: str | None = None
    ) -> Table:
        """Return the versioned table ``name``."""
        return Table(self.spark, self.folder / name, partition_by, file_format)

    def read(self, *names: str) -> DataFrame:
        """Union the current rows of the named tables, whether versioned or append-only."""
        first, *others = names
        df = self._read(first)
        return (
            df.unionByName(self.read(*others), allowMissingColumns=True)
            if others
            else df
        )

    def read_batch(self, name: str, batch_id: int | str) -> DataFrame:
        """Read the rows that one batch appended to the table ``name``."""
        return self.spark.read.load(
            self.folder / f"{name}/batch={batch_id}", **self._layout(name)
        )

    def follow(self, name: str) -> DataFrame:
        """Read a declared table written by :meth:`append_once` as a stream."""
        return stream_files(
            self.spark, self.folder / name, self._layout(name)["schema"]
        )

    def replace(self, df: DataFrame, routes: Routes) -> None:
        """Overwrite all target tables, computing ``df`` only once."""
        with self.staged(df, routes) as paths:
            for name, schema in routes.schemas(df).items():
                move_files = (
                    partial(self._move_into, paths[name], name)
                    if name in paths
                    else None
                )
                self.table(name).adopt(schema, move_files)

    def append_once(
        self, batch_id: int | str, df: DataFrame, routes: Routes
    ) -> list[str]:
        """Idempotently append a batch to plain Parquet tables and return those that received rows.

        Each ``batch=<batch_id>`` directory is committed by an atomic rename, unless it exists.
        """
        for name, schema in routes.schemas(df).items():
            self.declare(name, schema)
        with self.staged(df, routes) as paths:
            for name, staged_path in paths.items():
                self.add_batch(staged_path, name, batch_id)
            return list(paths)

    def append_text_once(
        self, batch_id: int | str, text_df: DataFrame, name: str
    ) -> None:
        """Like :meth:`append_once`, but write a single-column DataFrame as text files."""
        self.declare(name, text_df.schema, "text")
        with self._staging() as staging_dir:
            text_df.write.text(self.folder / staging_dir)
            self.add_batch(staging_dir, name, batch_id)

    def declare(
        self, name: str, schema: StructType, file_format: str = "parquet"
    ) -> None:
        """Record an append-only table's format and schema so it can be read while still empty."""
        if not self.folder.exists(f"{name}/{LAYOUT_FILE}"):
            columns = (
                f"`{column.name}` {column.dataType.simpleString()}" for column in schema
            )
            layout = {"format": file_format, "schema": ", ".join(columns)}
            self.folder.write_text(f"{name}/{LAYOUT_FILE}", json.dumps(layout))

    @contextmanager
    def staged(self, df: DataFrame, routes: Routes) -> Iterator[dict[str, str]]:
        """Write ``df`` to a staging directory and yield the staged path of each non-empty table."""

        def null_if_unused(column: str) -> Column:
            tables = [
                name
                for name, cols in routes.tables.items()
                if not cols or column in cols
            ]
            if len(tables) == len(routes.tables):
                return col(column)
            return when(col("route").isin(tables), col(column)).alias(column)

        routed = df.withColumn("route", routes.target)
        writer = routed.select(
            *map(null_if_unused, df.columns), "route"
        ).write.partitionBy("route")
        # Allow one open file per table so tasks do not have to sort rows before writing.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": len(routes.tables) + 1
        }
        with self._staging() as staging_dir:
            with session_settings(df.sparkSession, writer_conf):
                writer.parquet(self.folder / staging_dir)
            paths = {
                name.removeprefix("route="): f"{staging_dir}/{name}"
                for name in self.folder.names(staging_dir)
            }
            if unknown_tables := set(paths) - set(routes.tables):
                raise ValueError(f"No table is declared for {sorted(unknown_tables)}.")
            yield paths

    def add_batch(self, staged_path: str, name: str, batch_id: int | str) -> None:
        """Move ``staged_path`` into the table ``name`` unless the batch already exists."""
        self._move_into(staged_path, name, f"batch={batch_id}")

    def _read(self, name: str) -> DataFrame:
        if self.folder.exists(f"{name}/{VERSIONS_DIR}"):
            return self.table(name).read()
        return self.spark.read.load(self.folder / name, **self._layout(name)).drop(
            "batch"
        )

    def _layout(self, name: str) -> dict[str, str]:
        if not self.folder.exists(f"{name}/{LAYOUT_FILE}"):
            raise FileNotFoundError(f"There is no table at {self.folder / name}.")
        return json.loads(self.folder.read_text(f"{name}/{LAYOUT_FILE}"))

    def _move_into(self, staged_path: str, table: str, subdir: str) -> None:
        if not self.folder.exists(f"{table}/{subdir}"):
            self.folder.move(staged_path, f"{table}/{subdir}")

    @contextmanager
    def _staging(self) -> Iterator[str]:
        staging_dir = self.folder.new_name("_staging/")
        try:
            yield staging_dir
        finally:
            self.folder.discard(staging_dir)
