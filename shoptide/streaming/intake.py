"""Ingestion stage of every streaming job: converts raw input to typed events in arrival order.

Each source is read and parsed once. Invalid rows are quarantined, and valid rows are
range-partitioned by ``seq`` into *parts* of bounded size. The parts are moved one at a time into
the events table, which the job's other queries read as a stream. The contents of a micro-batch
therefore depend on neither file order nor backlog size.
"""

import json
import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, substring_index, when

from shoptide.operators.ranges import compute_range_bounds, range_index
from shoptide.sources.outputs import Outputs, Routes
from shoptide.sources.readers import SPLIT_COLUMN, number_lines

log = logging.getLogger(__name__)

# Event column holding the watermark at arrival in epoch seconds, or null if no row can be late.
LATE_BEFORE_COLUMN = "late_before"

TABLE, PART = "_table", "_part"
MANIFEST_FILE = "_record.json"


class StagedPart(NamedTuple):
    """Events staged in ``folder`` pending a move to ``target``, with their ``earliest`` time."""

    folder: str
    target: str
    earliest: int


@dataclass
class _BatchManifest:
    """The feed's progress after a batch, and the parts that the batch was split into."""

    last_seq: int | None = None
    late_before: int | None = None
    parts: list = field(default_factory=list)


class FeedIngestor:
    """Ingests batches of ``validated_df`` into the events table ``name`` and quarantine tables.

    The ``TABLE`` column of ``validated_df`` holds each row's destination table, and ``tables`` maps
    each table to its columns. ``wait`` is the watermark delay in seconds, or None if unbounded.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        validated_df: DataFrame,
        tables: Mapping[str, Sequence[str]],
        rows_per_part: int,
        wait: int | None,
    ):
        self.name = name
        self.judged = validated_df
        self._outputs = outputs
        self._folder = outputs.folder
        self._routes = Routes(col(TABLE), tables)
        self._part_rows = rows_per_part
        self._wait = wait
        for table, schema in self._routes.schemas(validated_df).items():
            outputs.declare(table, schema)

    def events(self) -> DataFrame:
        """Read the events table as a stream, adding the ``late_before`` column."""
        part_dir = substring_index(
            substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        late_before = substring_index(part_dir, "_", -1).try_cast("long")
        return self._outputs.follow(self.name).withColumn(
            LATE_BEFORE_COLUMN, late_before
        )

    def take(self, batch_df: DataFrame, batch_id: int) -> list[StagedPart]:
        """Stage one source batch idempotently and return its pending parts."""
        if not self._folder.exists(self._home(batch_id)):
            self._store(
                batch_df,
                batch_id,
                self._record(batch_id - 1) if batch_id else _BatchManifest(),
            )
        return self._waiting_in(batch_id)

    def waiting(self) -> list[StagedPart]:
        """Return all parts not yet moved to the events table, in arrival order."""
        batch_ids = map(int, self._folder.names(f"_intake/{self.name}"))
        return [part for batch_id in batch_ids for part in self._waiting_in(batch_id)]

    def _store(
        self, batch_df: DataFrame, batch_id: int, previous: _BatchManifest
    ) -> None:
        if SPLIT_COLUMN in batch_df.columns:
            batch_df = number_lines(batch_df, after=previous.last_seq or 0)
        observation = Observation()
        is_event = col(TABLE) == self.name
        event_time = when(is_event, col("epoch_s"))
        metrics = [
            count(event_time),
            F.min(event_time),
            F.max(event_time),
            F.min("seq"),
            F.max("seq"),
        ]
        batch_df = batch_df.observe(
            observation, *(metric.alias(f"_{i}") for i, metric in enumerate(metrics))
        )

        staging_dir = self._folder.new_name("_staging/")
        manifest = replace(previous, parts=[])
        with self._outputs.staged(batch_df, self._routes) as staged:
            event_count, earliest, latest, first_seq, last_seq = (
                observation.get[f"_{i}"] for i in range(5)
            )
            for table in staged.keys() - {self.name}:
                self._outputs.add_batch(staged[table], table, batch_id)
            part_ranges = [(0, earliest, latest)] if event_count else []
            if event_count > self._part_rows:
                part_ranges = self._cut(
                    staged[self.name],
                    staging_dir,
                    math.ceil(event_count / self._part_rows),
                )
            elif event_count:
                self._folder.move(staged[self.name], f"{staging_dir}/{PART}=0")

        for part_id, earliest, latest in part_ranges:
            target = f"{self.name}/batch={batch_id}-{part_id}_{manifest.late_before}"
            manifest.parts.append(
                StagedPart(f"{self._home(batch_id)}/{PART}={part_id}", target, earliest)
            )
            if self._wait is not None:
                manifest.late_before = _max_or_none(
                    manifest.late_before, latest - self._wait
                )
        if None not in (first_seq, previous.last_seq) and first_seq < previous.last_seq:
            log.warning(
                "%s went back from seq %d to %d.",
                self.name,
                previous.last_seq,
                first_seq,
            )
        manifest.last_seq = _max_or_none(previous.last_seq, last_seq)
        self._folder.write_text(
            f"{staging_dir}/{MANIFEST_FILE}", json.dumps(asdict(manifest))
        )
        self._folder.move(staging_dir, self._home(batch_id))

    def _cut(
        self, source: str, target: str, num_parts: int
    ) -> list[tuple[int, int, int]]:
        """Rewrite events as ``num_parts`` ranges of ``seq``; return each ID and min/max time."""
        reader = self._outputs.spark.read.schema(
            self._routes.schemas(self.judged)[self.name]
        )
        events = reader.parquet(self._folder / source)
        events = events.withColumn(
            PART, range_index("seq", compute_range_bounds(events, "seq", num_parts))
        )
        events.hint("rebalance", PART).write.partitionBy(PART).parquet(
            self._folder / target
        )
        return sorted(
            events.groupBy(PART).agg(F.min("epoch_s"), F.max("epoch_s")).collect()
        )

    def _waiting_in(self, batch_id: int) -> list[StagedPart]:
        parts = (StagedPart(*part) for part in self._record(batch_id).parts)
        return [part for part in parts if self._folder.exists(part.folder)]

    def _record(self, batch_id: int) -> _BatchManifest:
        return _BatchManifest(
            **json.loads(
                self._folder.read_text(f"{self._home(batch_id)}/{MANIFEST_FILE}")
            )
        )

    def _home(self, batch_id: int) -> str:
        return f"_intake/{self.name}/{batch_id:010d}"


def _max_or_none(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)
