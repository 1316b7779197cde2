"""Stateful stream processing that applies a batch operator to each micro-batch.

Spark's state store buffers rows until the watermark passes them. A *step* function then computes
results from the emitted rows and returns the few rows to keep as state for the next step.
"""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, sequence

from shoptide.functions.time import EVENT_TIME
from shoptide.session import cached, temporary_tables
from shoptide.sources.files import Folder
from shoptide.sources.tables import Table, create_empty_df
from shoptide.streaming.clock import MAX_EVENT_TIME, read_batch_watermark

# Sentinel watermark that marks all event times as complete once the input has ended.
ALL_TIME = 2**62

APPENDS_PER_COMPACTION = 16

# Takes rows and the watermark in epoch seconds; returns results and the state for the next step.
Step = Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]


class Stepwise(NamedTuple):
    """A stream and the step function that processes its micro-batches.

    every: run the step whenever the watermark crosses a multiple of this many seconds, even without
        new rows. If None, processing is in arrival order and the step runs whenever rows arrive.
    compact: if set, each step's state rows are appended to the existing state instead of replacing
        it. This function then compacts the accumulated state to the rows that are still needed.
    keys: with ``compact``, a step receives only the state rows whose keys appear in its batch.
    finish: computes the final results from the state that remains when the input ends.
    """

    released: DataFrame
    step: Step
    every: int | None = None
    compact: Callable[[DataFrame], DataFrame] | None = None
    keys: Sequence[str] = ()
    finish: Callable[[DataFrame], DataFrame] | None = None

    def then(self, transform: Callable[..., DataFrame], *args) -> "Stepwise":
        """Return a copy that applies ``transform(results, *args)`` to all results."""

        def step(df: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
            results, next_state = self.step(df, watermark)
            return transform(results, *args), next_state

        def finish(state: DataFrame) -> DataFrame:
            return transform(self.finish(state), *args)

        return self._replace(step=step, finish=self.finish and finish)

    def no_results(self) -> DataFrame:
        """Run the step on empty input to get a DataFrame with the result schema."""
        return self.step(
            create_empty_df(self.released.sparkSession, self.released.schema), 0
        )[0]


def buffer_in_event_order(events: DataFrame) -> DataFrame:
    """Buffer watermarked rows so each micro-batch is strictly later in event time than the last.

    Each row is its own group in the state store, so even a hot key is distributed evenly.
    """
    row_counts = events.groupBy(*events.columns).count()
    exploded_df = row_counts.withColumn("count", explode(sequence(lit(1), "count")))
    return exploded_df.drop("count", EVENT_TIME)


class MicroBatchProcessor:
    """Applies the step function to each micro-batch together with the state from earlier batches.

    Results are published first and state is committed last, under the batch ID. A batch that is
    replayed after a crash is therefore either skipped or reprocessed with the same rows.
    """

    def __init__(
        self,
        operator: Stepwise,
        checkpoint: str,
        state_path: str,
        publish: Callable[[DataFrame, int | str], object],
    ):
        self.work = operator
        self._publish = publish
        self._checkpoint = Folder(operator.released.sparkSession, checkpoint)
        self._carried = Table(operator.released.sparkSession, state_path)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_watermark, watermark = (
            read_batch_watermark(self._checkpoint, n) for n in (batch_id - 1, batch_id)
        )
        interval = self.work.every
        is_due = not interval or prev_watermark // interval < watermark // interval
        is_due = is_due and not self._carried.has_applied(str(batch_id))
        with cached(batch_df) if is_due else nullcontext():
            # The state store commits as the batch is read, so read it fully and exactly once.
            batch_df.write.format("noop").mode("append").save()
            if is_due:
                self._advance(
                    batch_df,
                    batch_id,
                    ALL_TIME if watermark >= MAX_EVENT_TIME else watermark,
                )

    def finish(self) -> None:
        """Flush the remaining results of an arrival-order operator once the input has ended."""
        if self.work.finish and self._carried.exists:
            with temporary_tables():
                self._publish(self.work.finish(self._carried.read()), "end")

    def _advance(self, df: DataFrame, batch_id: int, watermark: int) -> None:
        state_table = self._carried
        compact = self.work.compact
        if state_table.exists:
            df = df.unionByName(self._carried_over_to(df))
        results, next_state = self.work.step(df, watermark)
        self._publish(results, batch_id)
        if watermark == ALL_TIME:
            return
        if not compact:
            state_table.replace(next_state, load=str(batch_id))
        elif len(state_table.folders()) < APPENDS_PER_COMPACTION:
            state_table.append(next_state, load=str(batch_id))
        else:
            state_table.replace(
                compact(next_state.unionByName(state_table.read())), load=str(batch_id)
            )

    def _carried_over_to(self, batch_df: DataFrame) -> DataFrame:
        state, compact, keys = self._carried.read(), self.work.compact, self.work.keys
        if not compact:
            return state
        state = compact(state)
        if not keys:
            return state
        active_keys = batch_df.select(*keys).distinct()
        return state.join(
            active_keys,
            [state[k].eqNullSafe(active_keys[k]) for k in keys],
            "left_semi",
        )
