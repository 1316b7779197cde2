"""Jobs that count app marketing events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.time import HOUR
from shoptide.operators.sliding import SlidingWindows, window_counts
from shoptide.plans import marketing
from shoptide.plans.marketing import CHANNEL_GROUP_KEYS, MARKETING_WINDOWS
from shoptide.sources.feeds import MARKETING
from shoptide.sources.outputs import Outputs
from shoptide.sources.readers import Source, read_events
from shoptide.streaming.job import DEFAULT_RUN_CONFIG, Run, StreamJob
from shoptide.streaming.sliding import emit_closed_spans


def marketing_by_channel(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = MARKETING_WINDOWS.size,
    slide: int = MARKETING_WINDOWS.slide,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Aggregate a stream of marketing events into ``counts`` by window, channel and behavior."""
    return _run_windowed_count(
        StreamJob(spark, output, run),
        source,
        CHANNEL_GROUP_KEYS,
        SlidingWindows(size, slide),
    )


def marketing_total(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = MARKETING_WINDOWS.size,
    slide: int = MARKETING_WINDOWS.slide,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Aggregate a stream of marketing events into ``counts``, with one total per window."""
    return _run_windowed_count(
        StreamJob(spark, output, run), source, (), SlidingWindows(size, slide)
    )


def marketing_without_redeliveries(
    spark: SparkSession,
    source: str,
    output: str,
    size: int = HOUR,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Aggregate a stream of marketing events into ``counts``, deduplicating on ``seq``.

    A duplicate that arrives after its window has closed is late, so it is not counted either.
    """
    job = StreamJob(spark, output, run)
    promotion_events = _read_promotion_events(job, source, size)
    job.write(marketing.count_deduplicated_promotions(promotion_events, size), "counts")
    return job.execute()


def backfill_marketing(
    spark: SparkSession,
    source: Source,
    output: str,
    size: int = MARKETING_WINDOWS.size,
    slide: int = MARKETING_WINDOWS.slide,
) -> Outputs:
    """Recompute the ``counts`` table from stored events, including both detail rows and totals."""
    rollup = marketing.marketing_rollup(
        read_events(spark, source, MARKETING), SlidingWindows(size, slide)
    )
    outputs = Outputs(spark, output)
    outputs.table("counts").replace(rollup)
    return outputs


def _read_promotion_events(job: StreamJob, source: str, pane: int) -> DataFrame:
    events = job.rows(source, MARKETING.schema, marketing.event_epoch_seconds())
    return job.watermarked(events, marketing.is_promotion_event(), pane)


def _run_windowed_count(
    job: StreamJob, source: str, keys: Sequence[str], windows: SlidingWindows
) -> Outputs:
    spans = emit_closed_spans(
        _read_promotion_events(job, source, windows.pane), keys, windows
    )
    counts = spans.then(window_counts, keys, windows).then(
        marketing.labelled_counts, windows
    )
    job.write_steps(counts, "counts")
    return job.execute()
