"""Orchestrates a streaming job's inputs, quarantine, late rows, results and checkpoints."""

import heapq
import logging
import uuid
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    isnull,
    lit,
    nullif,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from shoptide.functions.time import floor_to
from shoptide.operators.rows import union
from shoptide.session import (
    cached,
    session_settings,
    get_shuffle_partitions,
    temporary_tables,
)
from shoptide.sources.feeds import LINE_SCHEMA, Feed
from shoptide.sources.files import Folder
from shoptide.sources.lines import STATUS_ACCEPTED, parse_lines
from shoptide.sources.outputs import Outputs, Routes
from shoptide.sources.readers import TEXT_PREFIX, stream_files
from shoptide.sources.topics import KAFKA_PREFIX, Topic
from shoptide.streaming.clock import (
    UNBOUNDED_DELAY,
    LAST_TICK,
    tick_before,
    with_watermark,
)
from shoptide.streaming.intake import (
    LATE_BEFORE_COLUMN,
    TABLE,
    FeedIngestor,
    StagedPart,
)
from shoptide.streaming.runner import (
    QuerySpec,
    run_available_now,
    run_on_interval,
    build_stream_settings,
)
from shoptide.streaming.stepwise import MicroBatchProcessor, Stepwise

log = logging.getLogger(__name__)

EVENTS = "events"
QUARANTINE = "quarantine"
LATE = "late"

BATCH_ROWS_PER_TASK = 1_000_000
MIN_SPLIT_BYTES = 4 * 2**20

# Checkpoint marker files: the input has ended; at least one run used a bounded watermark delay.
END_OF_INPUT = "ticks/last.txt"
LIMITED_WAIT = "limited_wait"


@dataclass(frozen=True)
class Run:
    """Run options for a streaming job. By default, the input is bounded and read to the end.

    live: treat the input as unbounded and emit results after the job's default watermark delay.
    pause: stop once the available input is read, leaving all windows open for the next run.
    wait: watermark delay in seconds. Defaults to the job's own delay, or no limit on stored input.
    most_drift: quarantine rows timestamped more than this many seconds ahead of the wall clock.
    from_latest: on the first start, skip data already in the source.
    batch_rows: approximate maximum events per micro-batch. Defaults to a million per shuffle task.
    files_per_batch: maximum number of files to ingest per batch on live input.
    trigger_seconds: trigger interval of a live job.
    checkpoint: checkpoint location. Defaults to ``_checkpoints`` in the output folder.
    echo: also print results to the console.
    """

    live: bool = False
    pause: bool = False
    wait: int | None = None
    most_drift: int | None = None
    from_latest: bool = False
    batch_rows: int | None = None
    files_per_batch: int | None = None
    trigger_seconds: int = 5
    checkpoint: str | None = None
    echo: bool = False

    @property
    def ends_input(self) -> bool:
        """Whether the available input is final, so no more data can arrive."""
        return not (self.live or self.pause)


DEFAULT_RUN_CONFIG = Run()


class StreamJob:
    """Registers and runs a job's streaming queries; a stopped job resumes from its checkpoint."""

    def __init__(self, spark: SparkSession, output: str, run: Run, live_wait: int = 0):
        self.spark = spark
        self.run = run
        self.outputs = Outputs(spark, output)
        self.wait = self.patience(run.wait, live_wait)
        self._batch_rows = (
            run.batch_rows or BATCH_ROWS_PER_TASK * get_shuffle_partitions(spark)
        )
        self._checkpoints = Folder(
            spark, run.checkpoint or self.outputs.folder / "_checkpoints"
        )
        self._intakes: list[FeedIngestor] = []
        self._stages: list[list[QuerySpec]] = [[]]
        self._sources: set[str] = set()
        self._steppers: list[tuple[MicroBatchProcessor, Routes]] = []
        self._claim_output()
        if self.wait < UNBOUNDED_DELAY:
            self._mark(LIMITED_WAIT)

    @property
    def started_live(self) -> bool:
        """Whether the first run was live. A restarted job must select the same queries."""
        self._mark("first_run", "live" if self.run.live else "stored")
        return self._checkpoints.read_text("first_run") == "live"

    def patience(self, configured_delay: int | None, live_default: int) -> int:
        """Return the configured delay if set, else ``live_default`` if live, else unbounded."""
        if configured_delay is not None:
            return min(configured_delay, UNBOUNDED_DELAY)
        return live_default if self.run.live else UNBOUNDED_DELAY

    def lines(
        self, source: str, feed: Feed, prefix: str = "", zone: str = "UTC"
    ) -> DataFrame:
        """Parse a raw feed into typed events. Its table names start with ``prefix``."""
        return self.interleaved({prefix: (source, feed)}, prefix, zone).drop("feed")

    def interleaved(
        self, feeds: Mapping[str, tuple[str, Feed]], prefix: str = "", zone: str = "UTC"
    ) -> DataFrame:
        """Parse and merge raw feeds in ``seq`` order; the ``feed`` column is their 0-based index.

        ``feeds`` maps each quarantine table prefix to its source and feed.
        """
        if len({source.startswith(TEXT_PREFIX) for source, _ in feeds.values()}) > 1:
            raise ValueError(
                "Lines of text files cannot be ordered among numbered lines."
            )
        validated_dfs, tables, columns = [], {}, ["feed", "seq"]
        for feed_index, (feed_prefix, (source, feed)) in enumerate(feeds.items()):
            parsed_df = parse_lines(self._spread_lines(source), feed, zone)
            parsed_df = parsed_df.withColumn("feed", lit(feed_index))
            fault = nullif("status", lit(STATUS_ACCEPTED))
            validated_dfs.append(
                self._judged(
                    parsed_df, fault, prefix + EVENTS, feed_prefix + QUARANTINE
                )
            )
            tables[feed_prefix + QUARANTINE] = ["seq", "line", "reason"]
            columns += [name for name in feed.fields if name not in columns]
        return self._take_in(
            prefix + EVENTS, union(validated_dfs), tables | {prefix + EVENTS: columns}
        )

    def rows(
        self,
        source: str,
        schema: str,
        event_time: Column | None = None,
        fault: Column | None = None,
    ) -> DataFrame:
        """Ingest a typed feed. ``event_time`` supplies ``epoch_s`` if the feed lacks that column.

        Rows with a null event time, or for which ``fault`` yields a rejection reason, are
        quarantined. A feed without ``seq`` is replayed in event-time order.
        """
        raw_df = self._stream(source, schema)
        df = raw_df if event_time is None else raw_df.withColumn("epoch_s", event_time)
        df = df if "seq" in df.columns else df.withColumn("seq", col("epoch_s"))
        validated_df = self._judged(
            df, when(isnull("epoch_s"), "no_time").otherwise(fault)
        )
        tables = {QUARANTINE: [*raw_df.columns, "reason"], EVENTS: df.columns}
        return self._take_in(EVENTS, validated_df, tables)

    def follow(self, name: str) -> DataFrame:
        """Read one of the job's tables as a stream. Later queries run in a downstream stage."""
        self._stages.append([])
        return self.outputs.follow(name)

    def watermarked(
        self,
        events: DataFrame,
        predicate: Column | None = None,
        pane: int | None = None,
        grace: Column | int = 0,
        late: str = LATE,
    ) -> DataFrame:
        """Return :meth:`on_time` events matching ``predicate``; all events drive the watermark."""
        events = self.on_time(events, predicate, pane, grace, late)
        # Events accepted only because of the grace period have their time clamped to the watermark.
        event_time = "epoch_s" if pane else greatest("epoch_s", LATE_BEFORE_COLUMN)
        return with_watermark(
            events, self.wait, event_time, self.ticks(), predicate
        ).drop(LATE_BEFORE_COLUMN)

    def on_time(
        self,
        events: DataFrame,
        predicate: Column | None = None,
        pane: int | None = None,
        grace: Column | int = 0,
        late: str = LATE,
    ) -> DataFrame:
        """Filter out late events, writing those that match ``predicate`` to the table ``late``.

        An event is on time until the watermark passes its time plus ``grace`` or, when aggregating
        by ``pane``, the end of its pane. This keeps Spark from silently dropping late rows.
        """
        if not self._checkpoints.exists(LIMITED_WAIT):
            return events
        cutoff = col(LATE_BEFORE_COLUMN) - grace
        is_late = col("epoch_s") < (floor_to(cutoff - 1, pane) if pane else cutoff)
        late_events = events.filter(
            is_late if predicate is None else is_late & predicate
        )
        self._write_files(late_events, late)
        return events.filter(~is_late.eqNullSafe(True))

    def ticks(self) -> DataFrame:
        """Return the tick stream that advances watermarks when replaying stored input."""
        self._checkpoints.create("ticks")
        return self.spark.readStream.text(self._checkpoints / "ticks")

    def write(self, df: DataFrame, target: Routes | str) -> None:
        """Append each row exactly once to the table that ``target`` names or routes it to."""
        if isinstance(target, Routes):
            self.declare(df, target)
            self.each_batch(
                df, "routed", partial(self.publish, routes=target), cache=False
            )
            return
        self._write_files(df, target)
        if self.run.echo:
            self._add(
                "echo", df.writeStream.format("console").option("truncate", False)
            )

    def write_steps(
        self,
        operator: Stepwise,
        target: Routes | str,
        after: Callable[[int], None] | None = None,
    ) -> None:
        """Like :meth:`write`, for a stepwise ``operator``.

        ``after`` is called with the ID of each batch that produced results.
        """
        routes = Routes.to(target) if isinstance(target, str) else target

        def publish(results: DataFrame, batch_id: int | str) -> None:
            if self.publish(results, batch_id, routes) and after:
                after(batch_id)

        processor = MicroBatchProcessor(
            operator,
            self._checkpoints / "steps",
            self._checkpoints / "carried",
            publish,
        )
        self._steppers.append((processor, routes))
        self.each_batch(operator.released, "steps", processor, cache=False)

    def declare(self, df: DataFrame, routes: Routes) -> None:
        """Declare the destination tables for ``df`` so they can be read while still empty."""
        for name, schema in routes.schemas(df).items():
            self.outputs.declare(name, schema)

    def each_batch(
        self,
        df: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], object],
        mode: str = "append",
        cache: bool = True,
    ) -> None:
        """Call ``handler`` with each micro-batch and its ID; the last is replayed after a crash.

        ``cache`` can be disabled if the handler reads the batch only once.
        """
        self._add(name, _batch_writer(df, handler, cache), mode)

    def publish(self, df: DataFrame, batch_id: int | str, routes: Routes) -> list[str]:
        """Append a micro-batch's results idempotently; return the tables that have rows from it."""
        table_names = self.outputs.append_once(batch_id, df, routes)
        if self.run.echo:
            for name in table_names:
                print(f"Batch {batch_id} of {name}")
                self.outputs.read_batch(name, batch_id).show(truncate=False)
        return table_names

    def execute(self) -> Outputs:
        """Run all queries: until stopped if live and not pausing, else until the input is read."""
        if self._checkpoints.exists("finished"):
            log.warning(
                "The input of %s has ended; nothing is read.", self.outputs.folder.path
            )
            return self.outputs
        settings = build_stream_settings(
            self.spark, self._checkpoints.is_local, self._input_bytes()
        )
        if not self._checkpoints.exists(END_OF_INPUT):
            run_available_now(self.spark, self._intake_queries(release=False), settings)
        self._replay(settings)
        for processor, routes in self._steppers:
            if self.run.ends_input:
                processor.finish()
            if not all(map(self.outputs.folder.exists, routes.tables)):
                self.declare(processor.work.no_results(), routes)
        if self.run.ends_input:
            self._mark("finished")
        elif not self.run.pause:
            queries = [*self._intake_queries(release=True), *sum(self._stages, [])]
            run_on_interval(self.spark, queries, settings, self.run.trigger_seconds)
        return self.outputs

    def _replay(self, settings: Mapping[str, object]) -> None:
        """Replay pending parts through the queries, as many at a time as the job has inputs.

        On bounded input, the watermark tracks the earliest unprocessed event time. No row is late,
        and state is retained only as long as the out-of-order data requires.
        """
        pending_parts = (ingestor.waiting() for ingestor in self._intakes)
        parts = list(heapq.merge(*pending_parts, key=lambda part: part.earliest))
        earliest_remaining = list(
            accumulate((part.earliest for part in reversed(parts)), min)
        )[::-1]
        for start in range(0, max(len(parts), 1), len(self._intakes)):
            stop = start + len(self._intakes)
            self._release(parts[start:stop])
            if self.run.ends_input and stop >= len(parts):
                self._mark(END_OF_INPUT, str(LAST_TICK))
            elif self.run.ends_input and self.wait >= UNBOUNDED_DELAY:
                tick = tick_before(earliest_remaining[stop])
                self._mark(f"ticks/{tick}.txt", str(tick))
            for stage in self._stages:
                run_available_now(self.spark, stage, settings)

    def _release(self, parts: list[StagedPart]) -> None:
        for part in parts:
            self.outputs.folder.move(part.folder, part.target)

    def _intake_queries(self, release: bool) -> list[QuerySpec]:
        def build_query(ingestor: FeedIngestor) -> QuerySpec:
            def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
                parts = ingestor.take(batch_df, batch_id)
                self._release(parts if release else [])

            writer = _batch_writer(ingestor.judged, ingest_batch, cache=False)
            return QuerySpec(writer, "append", self._checkpoints / ingestor.name)

        return list(map(build_query, self._intakes))

    def _take_in(
        self, name: str, validated_df: DataFrame, tables: Mapping[str, list[str]]
    ) -> DataFrame:
        delay = self.wait if self.wait < UNBOUNDED_DELAY else None
        self._intakes.append(
            FeedIngestor(
                self.outputs, name, validated_df, tables, self._batch_rows, delay
            )
        )
        events = self._intakes[-1].events()
        if self._checkpoints.exists(LIMITED_WAIT):
            return events
        return events.withColumn(LATE_BEFORE_COLUMN, lit(None).cast("long"))

    def _judged(
        self,
        df: DataFrame,
        fault: Column,
        events_table: str = EVENTS,
        quarantine_table: str = QUARANTINE,
    ) -> DataFrame:
        if self.run.most_drift is not None:
            exceeds_drift = (
                col("epoch_s") > unix_seconds(current_timestamp()) + self.run.most_drift
            )
            fault = coalesce(fault, when(exceeds_drift, "future_time"))
        table = when(isnull("reason"), events_table).otherwise(quarantine_table)
        return df.withColumn("reason", fault).withColumn(TABLE, table)

    def _claim_output(self) -> None:
        """Link the output to the checkpoint by run ID, so no run builds on another's results."""
        self._mark("run_id", uuid.uuid4().hex)
        run_id = self._checkpoints.read_text("run_id")
        output = self.outputs.folder
        if not output.exists("_run_id"):
            output.write_text("_run_id", run_id)
        elif output.read_text("_run_id") != run_id:
            raise FileExistsError(
                f"{output.path} holds another run's results; pick a new folder."
            )

    def _spread_lines(self, source: str) -> DataFrame:
        """Read lines for parsing, repartitioning stored input too small for one split per core."""
        lines = self._stream(source, LINE_SCHEMA)
        cores = self.spark.sparkContext.defaultParallelism
        if not self.run.ends_input or source.startswith((TEXT_PREFIX, KAFKA_PREFIX)):
            return lines
        is_small = Folder(self.spark, source).size() < cores * MIN_SPLIT_BYTES
        return lines.repartition(cores, "seq") if is_small else lines

    def _stream(self, source: str, schema: str) -> DataFrame:
        self._sources.add(source)
        if source.startswith(KAFKA_PREFIX):
            if schema != LINE_SCHEMA:
                raise ValueError("Topics carry lines; this job reads typed Parquet.")
            return Topic.at(source).stream(
                self.spark, self.run.from_latest, self._batch_rows
            )
        first_start_ms = None
        if self.run.from_latest:
            self._mark("first_start")
        if self._checkpoints.exists("first_start"):
            first_start_ms = self._checkpoints.modified_ms("first_start")
        # Stored files are unordered, so all of them must be read to determine the row order.
        max_files = self.run.files_per_batch if self.run.live else None
        return stream_files(self.spark, source, schema, max_files, first_start_ms)

    def _write_files(self, df: DataFrame, name: str) -> None:
        self.outputs.declare(name, df.schema)
        writer = df.writeStream.format("parquet").option(
            "path", self.outputs.folder / name
        )
        self._add(name, writer)

    def _add(self, name: str, writer: DataStreamWriter, mode: str = "append") -> None:
        self._stages[-1].append(QuerySpec(writer, mode, self._checkpoints / name))

    def _mark(self, name: str, text: str = "") -> None:
        if not self._checkpoints.exists(name):
            self._checkpoints.write_text(name, text)

    def _input_bytes(self) -> int | None:
        """Return the job's total input size in bytes, or None if unknown."""
        if not self.run.ends_input or any(
            source.startswith(KAFKA_PREFIX) for source in self._sources
        ):
            return None
        return sum(
            Folder(self.spark, source.removeprefix(TEXT_PREFIX)).size()
            for source in self._sources
        )


def _batch_writer(
    df: DataFrame, handler: Callable[[DataFrame, int], object], cache: bool
) -> DataStreamWriter:
    def process_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # AQE is safe here: the streaming plan is already fixed and the handler runs batch queries.
        aqe_settings = {"spark.sql.adaptive.enabled": "true"}
        cache_context = cached(batch_df) if cache else nullcontext()
        with session_settings(
            batch_df.sparkSession, aqe_settings
        ), cache_context, temporary_tables():
            handler(batch_df, batch_id)

    return df.writeStream.foreachBatch(process_with_aqe)
