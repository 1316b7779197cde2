"""An append-only set of 128-bit hashes, stored as tiered runs of bucketed, sorted Parquet files.

All runs use the same bucketing, so a batch is shuffled once and then sort-merge joined with each
run without shuffling the run. Compaction keeps the run count logarithmic in the number of batches.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators.rows import union
from shoptide.session import session_settings, get_shuffle_partitions
from shoptide.sources.files import Folder

HASH_COLUMNS = ["high", "low"]
RUN_SCHEMA = "high bigint, low bigint, owner bigint"

SORTED_BUCKET_SCAN_CONF = {
    # Lets a sort-merge join reuse the sort order of single-file buckets.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Otherwise Spark treats a union of runs as bucketed, and compaction writes one file per run.
    "spark.sql.unionOutputPartitioning": "false",
}


class SortedRunStore:
    """Stores previously seen hashes, each with its ``owner``, in a ``folder`` all executors share.

    When a level reaches ``fanout`` runs, they are compacted into one run on the next level. Runs
    are immutable and never deleted; a small manifest, written last, lists the active ones. A new
    store uses the session's shuffle partition count as its bucket count. Use one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, fanout: int = 3):
        if fanout < 2:
            raise ValueError("A level must hold at least two runs.")
        self._spark = spark
        self._folder = Folder(spark, folder)
        self._fanout = fanout
        latest_name = max(self._folder.names("manifests"), default=None)
        manifest = (
            json.loads(self._folder.read_text(f"manifests/{latest_name}"))
            if latest_name
            else {}
        )
        self._buckets: int = manifest.get("buckets", get_shuffle_partitions(spark))
        self._batches: dict[str, str] = manifest.get("batches", {})
        self.levels: list[list[str]] = manifest.get("levels", [[]])

    def add(self, batch_id: str, hashes_df: DataFrame) -> DataFrame:
        """Add a batch of distinct ``(high, low, owner)`` rows and return those not seen before.

        Idempotent: re-adding a ``batch_id`` returns its original result, so retries are safe.
        """
        if batch_id not in self._batches:
            with session_settings(self._spark, SORTED_BUCKET_SCAN_CONF):
                self._compact()
                run = self._write(self.unseen(hashes_df))
            self.levels[0].append(run)
            self._batches[batch_id] = run
            manifest = {
                "buckets": self._buckets,
                "batches": self._batches,
                "levels": self.levels,
            }
            self._folder.write_text(
                f"manifests/{len(self._batches):09d}.json", json.dumps(manifest)
            )
        return self._spark.read.schema(RUN_SCHEMA).parquet(
            self._folder / self._batches[batch_id]
        )

    def unseen(self, hashes_df: DataFrame) -> DataFrame:
        """Return the rows of ``hashes_df`` whose hash is not in any run."""
        for runs in reversed(self.levels):
            for run in runs:
                hashes_df = hashes_df.join(
                    self._read(run).hint("merge"), HASH_COLUMNS, "left_anti"
                )
        return hashes_df

    def _compact(self) -> None:
        level = 0
        while len(self.levels[level]) >= self._fanout:
            merged_run = self._write(union(map(self._read, self.levels[level])))
            self.levels[level] = []
            level += 1
            if level == len(self.levels):
                self.levels.append([])
            self.levels[level].append(merged_run)

    def _write(self, hashes_df: DataFrame) -> str:
        run = self._folder.new_name("run-")
        writer = hashes_df.repartition(self._buckets, *HASH_COLUMNS).write.format(
            "parquet"
        )
        with self._table_name() as table:
            writer.bucketBy(self._buckets, *HASH_COLUMNS).sortBy(
                *HASH_COLUMNS
            ).saveAsTable(table, path=self._folder / run)
        return run

    def _read(self, run: str) -> DataFrame:
        location = (self._folder / run).replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({RUN_SCHEMA}) USING parquet"
                f" CLUSTERED BY (high, low) SORTED BY (high, low) INTO {self._buckets} BUCKETS"
                f" LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a unique table name and drop the table on exit.

        Spark reads bucketing metadata only from the catalog. Dropping an external table leaves its
        files in place.
        """
        name = f"sorted_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
