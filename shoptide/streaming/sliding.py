"""Streaming sliding windows that keep state per pane instead of per window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, window

from shoptide.functions.time import EVENT_TIME
from shoptide.operators.sliding import SlidingWindows, split_spans
from shoptide.streaming.stepwise import Stepwise


def aggregate_panes(
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    agg_exprs: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate watermarked ``events`` into spans, each with its pane in the ``window`` column.

    ``agg_exprs`` defaults to a row count named ``cnt``.
    """
    panes = events.groupBy(
        window(EVENT_TIME, f"{windows.pane} seconds"), *keys, *windows.span()
    )
    return panes.agg(*(agg_exprs or [count("*").alias("cnt")]))


def emit_closed_spans(
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    agg_exprs: Sequence[Column] = (),
) -> Stepwise:
    """Emit spans covering exactly the windows that closed in each micro-batch.

    A closed pane can still belong to open windows; that part of its span is kept in state.
    """

    def step(spans: DataFrame, watermark: int) -> tuple[DataFrame, DataFrame]:
        return split_spans(spans, (watermark // windows.slide + 1) * windows.slide)

    panes = aggregate_panes(events, keys, windows, agg_exprs).drop("window")
    return Stepwise(panes, step, every=windows.pane)
