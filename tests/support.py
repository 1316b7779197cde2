"""Shared test helpers."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shoptide.sources.feeds import LINE_SCHEMA

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Create an Arrow table from tuples and a DDL schema such as ``"seq bigint, line string"``."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    column_names = [name for name, _ in fields]
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def prepend_seq(rows) -> list[tuple]:
    """Prepend a 1-based ``seq`` value to each tuple."""
    return [(seq, *row) for seq, row in enumerate(rows, start=1)]


def write_parquet(path: Path, schema: str, rows) -> str:
    """Write tuples to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def to_csv_line(*values) -> str:
    """Format values as a comma-separated line, writing None as an empty field."""
    return ",".join("" if value is None else str(value) for value in values)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "**" / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(file_pattern)).create_view(path.stem)
    return connection


def assert_matches_sql(df: DataFrame, data_dir: str, query: str) -> int:
    """Assert that column names, types and values match DuckDB's result; return the row count."""
    actual, expected = (
        df.toArrow(),
        connect_duckdb(data_dir).sql(query).to_arrow_table(),
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    exact_columns = [
        field.name for field in actual.schema if field.type != pa.float64()
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_columns):
        actual_rows = _to_multiset(actual.select(exact_columns))
        expected_rows = _to_multiset(expected.select(exact_columns))
        extra = list(actual_rows - expected_rows)
        missing = list(expected_rows - actual_rows)
        raise AssertionError(f"extra: {extra[:5]}, missing: {missing[:5]}")
    for name in set(actual.schema.names) - set(exact_columns):
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-12
        )
    return actual.num_rows


def _to_multiset(table: pa.Table) -> Counter:
    return Counter(zip(*table.to_pydict().values()))


def delete_last_commits(output_dir: str) -> None:
    """Delete each query's last commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(output_dir).glob("_checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def stream_progress() -> Iterator[list]:
    """Capture the progress reports of all streaming queries stopped inside the block."""
    reports, original_stop = [], StreamingQuery.stop

    def record_progress_and_stop(query: StreamingQuery) -> None:
        reports.extend(query.recentProgress)
        original_stop(query)

    with patch.object(StreamingQuery, "stop", record_progress_and_stop):
        yield reports


class LandingZone:
    """A source directory that tests add files to, assigning consecutive ``seq`` values to rows."""

    def __init__(self, directory: Path, schema: str = LINE_SCHEMA):
        directory.mkdir(parents=True)
        self.path = str(directory)
        self._schema = schema
        self._next_seq = 1

    def add(self, *rows) -> None:
        """Atomically add one Parquet file. With ``LINE_SCHEMA``, tuples are encoded as CSV lines."""
        if self._schema == LINE_SCHEMA:
            rows = [
                (to_csv_line(*row) if isinstance(row, tuple) else row,) for row in rows
            ]
        first_seq = self._next_seq
        self._next_seq += len(rows)
        staging_path = Path(self.path, f".{first_seq}")
        write_parquet(
            staging_path,
            self._schema,
            [(seq, *row) for seq, row in enumerate(rows, first_seq)],
        )
        staging_path.rename(Path(self.path, f"{first_seq:06d}.parquet"))
