"""Shared query helpers for running jobs on stored feeds and loading reference SQL."""

import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoptide.session import new_scratch_path
from shoptide.sources.loads import write_in_loads
from shoptide.sources.outputs import Outputs
from shoptide.sources.readers import table_path
from shoptide.streaming.job import Run

# Number of loads a stored feed is split into for jobs that update a table incrementally.
NUM_LOADS = 3

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def run_job(
    job: Callable[..., Outputs],
    spark: SparkSession,
    data_dir: str,
    *tables: str,
    **options,
) -> Outputs:
    """Run ``job`` on the given tables in ``data_dir``, writing to a new output directory."""
    source_paths = (table_path(data_dir, table) for table in tables)
    return job(spark, *source_paths, new_scratch_path(spark, job.__name__), **options)


def replay_in_loads(job: Callable[..., Outputs], df: DataFrame, **options) -> Outputs:
    """Replay ``df`` in arrival order through a streaming ``job``, resuming it after each load."""
    spark = df.sparkSession
    landing_dir = new_scratch_path(spark, "landing")
    output_dir = new_scratch_path(spark, job.__name__)
    for has_more_loads in write_in_loads(df, landing_dir, NUM_LOADS):
        job(spark, landing_dir, output_dir, run=Run(pause=has_more_loads), **options)
    return Outputs(spark, output_dir)


def has_sql(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL file."""
    return name in _SQL_FILES


def sql(name: str) -> str:
    """Load the DuckDB statement in ``<name>.sql``, expanding each ``{{other}}`` into a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{sql(match[1])})", template)
