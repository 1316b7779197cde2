"""Jobs that track the payment status of orders."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when

from shoptide.functions.time import MINUTE, floor_div
from shoptide.plans import orders
from shoptide.plans.orders import (
    PAID,
    PAYMENT_TIMEOUT_SECONDS,
    TIMEOUT,
    is_create_event,
    is_pay_event,
)
from shoptide.sources.feeds import ORDERS
from shoptide.sources.outputs import Outputs, Routes
from shoptide.sources.readers import Source, read_events
from shoptide.streaming import sequences
from shoptide.streaming.episodes import write_episode_outcomes
from shoptide.streaming.job import DEFAULT_RUN_CONFIG, Run, StreamJob

# On live input, how long an order waits for a late payment, or a payment for its order.
LIVE_GRACE_PERIOD = 5 * MINUTE

# Ranges of this many consecutive order ids are assigned round-robin to status table partitions.
IDS_PER_RANGE = 2**20
NUM_ORDER_PARTITIONS = 1024


def order_timeouts(
    spark: SparkSession,
    source: str,
    output: str,
    within: int = PAYMENT_TIMEOUT_SECONDS,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream raw order events and write one outcome per create event to ``paid`` or ``timeout``."""
    job = StreamJob(spark, output, run)
    events = job.watermarked(
        job.lines(source, ORDERS), is_create_event() | is_pay_event()
    )
    matches = sequences.match_followed_by(
        events, ["order_id"], is_create_event(), is_pay_event(), within
    )
    job.write_steps(
        matches.then(orders.creation_verdicts), Routes.by_status(PAID, TIMEOUT)
    )
    return job.execute()


def order_pay_status(
    spark: SparkSession,
    source: str,
    output: str,
    within: int = PAYMENT_TIMEOUT_SECONDS,
    grace: int | None = None,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream raw order events and write one outcome per order to ``paid`` or ``exceptions``.

    An order stays open for ``grace`` seconds past its deadline (by default five minutes on live
    input, otherwise until the input ends). A later payment is reported separately, as a payment
    with no create event. On live input, an order is emitted as soon as the watermark has passed
    both its create and pay events.
    """
    job = StreamJob(spark, output, run)
    grace = job.patience(grace, LIVE_GRACE_PERIOD)
    state_timeout = when(is_create_event(), within + grace).otherwise(grace)
    events = job.watermarked(
        job.lines(source, ORDERS),
        is_create_event() | is_pay_event(),
        grace=state_timeout,
    )
    classify = partial(orders.with_pay_status, within=within)
    write_episode_outcomes(
        job,
        events,
        ["order_id"],
        state_timeout,
        orders.order_time_aggregates(),
        classify,
        _payment_status_routes(),
    )
    return job.execute()


def order_notices(
    spark: SparkSession,
    source: str,
    output: str,
    within: int = PAYMENT_TIMEOUT_SECONDS,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Emit each order's outcome to ``paid`` or ``exceptions`` as soon as it is known.

    Events are processed in arrival order, so none is treated as late. Matching create and pay
    events are emitted as soon as both have arrived. An unmatched event is emitted when the
    stream's maximum event time passes its deadline, or when a duplicate replaces it.
    """
    job = StreamJob(spark, output, run)
    arrivals = orders.prepare_order_arrivals(job.lines(source, ORDERS), within)
    notices = sequences.pair_arrivals(arrivals, ["order_id"], 1).then(
        orders.order_notices, within
    )
    job.write_steps(notices, _payment_status_routes())
    return job.execute()


def order_deadlines(
    spark: SparkSession,
    source: str,
    output: str,
    within: int = PAYMENT_TIMEOUT_SECONDS,
    grace: int | None = None,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Stream typed order events and write each outcome to ``verdicts``, never before its deadline.

    A payment waits ``grace`` seconds for its create event (by default five minutes on live input,
    otherwise until the input ends).
    """
    job = StreamJob(spark, output, run)
    grace = job.patience(grace, LIVE_GRACE_PERIOD)
    state_timeout = when(is_create_event(), max(within, grace)).otherwise(grace)
    is_valid_event = col("order_id").isNotNull() & (is_create_event() | is_pay_event())
    events = job.watermarked(
        job.rows(source, ORDERS.schema), is_valid_event, grace=state_timeout
    )
    order_times = orders.aggregate_order_times(events, patience=state_timeout)
    job.write(orders.classify_orders_at_deadline(order_times, within), "verdicts")
    return job.execute()


def merge_order_status(
    spark: SparkSession,
    source: Source,
    output: str,
    within: int = PAYMENT_TIMEOUT_SECONDS,
) -> Outputs:
    """Merge a batch of order events into the ``orders`` table.

    The merge is idempotent, and batches can be applied in any order. The ``shelf`` partition column
    is derived from the order id, so ids issued together share a partition. A batch reads and
    rewrites only the partitions that contain its orders.
    """

    def with_status_and_partition(states: DataFrame) -> DataFrame:
        partition_id = pmod(
            floor_div("order_id", IDS_PER_RANGE), lit(NUM_ORDER_PARTITIONS)
        )
        return orders.with_pay_status(states, within).withColumn("shelf", partition_id)

    def merge_states(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return with_status_and_partition(
            orders.merge_order_states(updates.unionByName(existing))
        )

    outputs = Outputs(spark, output)
    states = orders.build_order_states(read_events(spark, source, ORDERS))
    outputs.table("orders", "shelf").merge(
        with_status_and_partition(states), merge_states
    )
    return outputs


def _payment_status_routes() -> Routes:
    return Routes.split(col("status") == PAID, PAID, "exceptions")
