"""Jobs that match payments with receipts."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoptide.functions.text import is_non_empty
from shoptide.plans import payments
from shoptide.plans.payments import (
    RECONCILIATION_KEYS,
    MATCHED,
    NOTICE_STATUSES,
    STATUSES,
    MATCH_TOLERANCE_SECONDS,
)
from shoptide.session import cached
from shoptide.sources.feeds import ORDERS, RECEIPTS
from shoptide.sources.outputs import Outputs, Routes
from shoptide.sources.readers import Source, read_events
from shoptide.streaming.episodes import write_episode_outcomes
from shoptide.streaming.job import DEFAULT_RUN_CONFIG, Run, StreamJob
from shoptide.streaming.joins import interval_join
from shoptide.streaming.sequences import pair_arrivals

# On live input, how long a transaction stays open past the tolerance to absorb duplicate events.
LIVE_GRACE_PERIOD = 60


def pair_receipts(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    lower: int = -MATCH_TOLERANCE_SECONDS,
    upper: int = MATCH_TOLERANCE_SECONDS,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Write a many-to-many interval join of the raw order and receipt streams to ``pairs``."""
    job = StreamJob(spark, output, run)
    join_sides = payments.prepare_join_sides(
        *_read_payments_and_receipts(job, orders, receipts)
    )
    pairs = interval_join(
        *join_sides, ["tx_id"], payments.PAIR_TIME_COLUMNS, lower, upper
    )
    job.write_steps(pairs.then(lambda df: df.select(*payments.PAIR_COLUMNS)), "pairs")
    return job.execute()


def reconcile(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    tolerance: int = MATCH_TOLERANCE_SECONDS,
    grace: int | None = None,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Reconcile the raw order and receipt streams.

    Writes the ``matched``, ``unmatched_pay`` and ``unmatched_receipt`` tables. A transaction stays
    open for ``grace`` seconds past the tolerance (by default one minute on live input, otherwise
    until the input ends). A later event with the same id is reconciled separately. On live input,
    a transaction is emitted as soon as the watermark has passed both its payment and its receipt.
    """
    job = StreamJob(spark, output, run)
    state_timeout = tolerance + job.patience(grace, LIVE_GRACE_PERIOD)
    events = payments.union_payments_and_receipts(
        *_read_payments_and_receipts(job, orders, receipts, state_timeout)
    )
    classify = partial(payments.judged_cases, tolerance=tolerance)
    routes = Routes.by_status(*STATUSES)
    write_episode_outcomes(
        job,
        events,
        RECONCILIATION_KEYS,
        state_timeout,
        payments.earliest_side_aggregates(),
        classify,
        routes,
    )
    return job.execute()


def transaction_notices(
    spark: SparkSession,
    orders: str,
    receipts: str,
    output: str,
    patience: int = MATCH_TOLERANCE_SECONDS,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Emit each payment and receipt outcome as soon as it is known, with one table per status.

    The feeds are interleaved by ``seq``, with order events first on ties, so no event is treated as
    late. A payment and its receipt are emitted as ``matched`` as soon as both have arrived. An
    unmatched event is emitted as ``unmatched_pay`` or ``unmatched_receipt`` once both feeds are more
    than ``patience`` seconds past it, or as ``replaced`` when a duplicate supersedes it.
    """
    job = StreamJob(spark, output, run)
    events = job.interleaved(
        {"order_": (orders, ORDERS), "receipt_": (receipts, RECEIPTS)}
    )
    arrivals = payments.prepare_transaction_arrivals(events, patience)
    outcomes = pair_arrivals(arrivals, RECONCILIATION_KEYS, sides=2)
    job.write_steps(
        outcomes.then(payments.transaction_notices), Routes.by_status(*NOTICE_STATUSES)
    )
    return job.execute()


def reconcile_by_id(
    spark: SparkSession, orders: Source, receipts: Source, output: str
) -> Outputs:
    """Reconcile stored payments and receipts by transaction id only, writing one table per status."""
    reconciled = payments.reconcile_by_id(
        read_events(spark, orders, ORDERS), read_events(spark, receipts, RECEIPTS)
    )
    outputs = Outputs(spark, output)
    outputs.replace(reconciled, Routes.by_status(*STATUSES))
    return outputs


def close_days(
    spark: SparkSession,
    orders: Source,
    receipts: Source,
    output: str,
    days: Sequence[date] = (),
    tolerance: int = MATCH_TOLERANCE_SECONDS,
) -> Outputs:
    """Write the daily ``summary`` and unmatched ``exceptions`` for the given UTC days (default all)."""
    reconciled = payments.reconcile_with_day(
        read_events(spark, orders, ORDERS),
        read_events(spark, receipts, RECEIPTS),
        tolerance,
    )
    outputs = Outputs(spark, output)
    day_partitions = [str(day) for day in days] or None
    with cached(reconciled):
        outputs.table("exceptions", "day").replace(
            reconciled.filter(col("status") != MATCHED), day_partitions
        )
        outputs.table("summary", "day").replace(
            payments.summarize_daily_reconciliation(reconciled), day_partitions
        )
    return outputs


def _read_payments_and_receipts(
    job: StreamJob, orders: str, receipts: str, grace: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Return watermarked payment and receipt streams, each with its own quarantine and late table."""
    order_events = job.lines(orders, ORDERS, "order_")
    receipt_events = job.lines(receipts, RECEIPTS, "receipt_")
    return (
        job.watermarked(
            order_events, is_non_empty("tx_id"), grace=grace, late="order_late"
        ),
        job.watermarked(receipt_events, grace=grace, late="receipt_late"),
    )
