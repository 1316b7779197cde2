"""Order payment status and timeout detection. A payment exactly at the deadline is late."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    inline,
    least,
    lit,
    percentile_approx,
    when,
)

from shoptide.functions.time import HOUR, MINUTE, calendar_day, window_end
from shoptide.operators.arrivals import EXPIRED, REPLACED, select_pair_member
from shoptide.operators.grouping import aggregate_by_session
from shoptide.operators.percentiles import cumulative_histogram, percentile
from shoptide.operators.rows import filter_not_null
from shoptide.operators.sequences import followed_by
from shoptide.operators.sliding import explode_windows

PAYMENT_TIMEOUT_SECONDS = 15 * MINUTE
PAID = "paid"
PAID_LATE = "paid_late"
TIMEOUT = "timeout"
PAY_WITHOUT_CREATE = "pay_without_create"


def is_create_event() -> Column:
    """True for an order creation event."""
    return col("event_type") == "create"


def is_pay_event() -> Column:
    """True for an order payment event."""
    return col("event_type") == "pay"


def filter_valid_order_events(events: DataFrame) -> DataFrame:
    """Return create and pay events with a non-null order ID and timestamp."""
    return filter_not_null(events, "order_id", "epoch_s").filter(
        is_create_event() | is_pay_event()
    )


def aggregate_order_times(
    events: DataFrame, *extra_aggregates: Column, patience: Column | None = None
) -> DataFrame:
    """Return ``(order_id, create_s, pay_s)`` from the earliest events, so duplicates have no effect.

    For streaming input, ``patience`` is the session gap: the seconds an event keeps its order open.
    """
    return aggregate_by_session(
        events, ["order_id"], patience, *order_time_aggregates(), *extra_aggregates
    )


def order_time_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest creation and payment times."""
    return [
        F.min(when(is_create_event(), col("epoch_s"))).alias("create_s"),
        F.min(when(is_pay_event(), col("epoch_s"))).alias("pay_s"),
    ]


def with_pay_status(
    orders: DataFrame, within: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Add a payment ``status`` to order times. A payment before creation counts as on time."""
    status = (
        when(col("create_s").isNull(), PAY_WITHOUT_CREATE)
        .when(col("pay_s").isNull(), TIMEOUT)
        .when(_wait() < within, PAID)
        .otherwise(PAID_LATE)
    )
    return orders.select(
        "order_id", status.alias("status"), *orders.drop("order_id").columns
    )


def classify_orders_at_deadline(
    orders: DataFrame, within: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Use order times to classify each created order as paid or timed out as of its deadline."""
    return filter_not_null(orders, "create_s").select(
        "order_id",
        "create_s",
        (col("create_s") + within).alias("deadline_s"),
        when(_wait() < within, PAID).otherwise(TIMEOUT).alias("status"),
    )


def creation_verdicts(matches: DataFrame) -> DataFrame:
    """Classify each create event as paid if it matched a subsequent payment, otherwise timed out."""
    return matches.select(
        col("first.seq").alias("create_seq"),
        "order_id",
        when(col("second").isNull(), TIMEOUT).otherwise(PAID).alias("status"),
        col("first.epoch_s").alias("create_s"),
        col("second.epoch_s").alias("pay_s"),
    )


def detect_order_timeouts(
    events: DataFrame, within: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Return a paid or timeout status for every create event. Only subsequent payments count."""
    matches = followed_by(
        filter_valid_order_events(events),
        ["order_id"],
        is_create_event(),
        is_pay_event(),
        within,
    )
    return creation_verdicts(matches)


def prepare_order_arrivals(
    events: DataFrame, within: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Prepare order events for pairing. Creations expire after ``within`` seconds, payments immediately."""
    return events.select(
        "order_id",
        "seq",
        "epoch_s",
        col("seq").alias("turn"),
        lit(0).alias("side"),
        when(is_create_event(), 0).when(is_pay_event(), 1).alias("half"),
        (col("epoch_s") + when(is_create_event(), within).otherwise(0)).alias(
            "deadline"
        ),
    )


def order_notices(
    outcomes: DataFrame, within: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Build one notice per create/pay pairing outcome. A payment that arrives first is never late."""
    create = select_pair_member(0)
    pay = select_pair_member(1)
    outcome = col("outcome")
    is_create_pending = col("waiter.half") == 0
    status = (
        when(outcome == REPLACED, REPLACED)
        .when(
            outcome == EXPIRED,
            when(is_create_pending, TIMEOUT).otherwise(PAY_WITHOUT_CREATE),
        )
        .when(
            is_create_pending & (pay["epoch_s"] - create["epoch_s"] >= within),
            PAID_LATE,
        )
        .otherwise(PAID)
    )
    return outcomes.select(
        create["seq"].alias("create_seq"),
        pay["seq"].alias("pay_seq"),
        "waiter.order_id",
        status.alias("status"),
        create["epoch_s"].alias("create_s"),
        pay["epoch_s"].alias("pay_s"),
        col("decided").alias("decided_seq"),
    )


def build_order_states(events: DataFrame) -> DataFrame:
    """Build a mergeable state per order: its times and the highest ``seq`` seen (``last_seq``)."""
    return aggregate_order_times(
        filter_valid_order_events(events), F.max("seq").alias("last_seq")
    )


def merge_order_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per order. The merge is commutative and idempotent."""
    return states.groupBy("order_id").agg(
        F.min("create_s").alias("create_s"),
        F.min("pay_s").alias("pay_s"),
        F.max("last_seq").alias("last_seq"),
    )


def summarize_payments(
    events: DataFrame, window_size: int = HOUR, within: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Compute payment status counts and exact latency percentiles per order creation window."""
    latencies = _get_created_orders(events).select(
        window_end("create_s", window_size).alias("window_end"), _wait().alias("wait")
    )
    latency = col("wait")

    def count_orders_where(condition: Column) -> Column:
        return F.sum(when(condition, col("cnt")).otherwise(0))

    return (
        cumulative_histogram(latencies, ["window_end"], "wait")
        .groupBy("window_end")
        .agg(
            F.sum("cnt").alias("created"),
            count_orders_where(latency < within).alias("paid"),
            count_orders_where(latency >= within).alias("paid_late"),
            count_orders_where(latency.isNull()).alias("unpaid"),
            percentile("wait", 50).alias("median_wait_s"),
            percentile("wait", 95).alias("p95_wait_s"),
        )
    )


def estimate_payment_latency(
    events: DataFrame,
    percentiles: Sequence[int] = (50, 90, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate payment latency percentiles per UTC day, within a rank error of ``1 / accuracy``."""
    latency_percentiles = percentile_approx(
        _wait(), [percent / 100 for percent in percentiles], accuracy
    )
    percentile_rows = inline(arrays_zip(lit(list(percentiles)), "waits")).alias(
        "percentile", "wait_s"
    )
    return (
        filter_not_null(_get_created_orders(events), "pay_s")
        .groupBy(calendar_day("create_s").alias("day"))
        .agg(count("*").alias("order_count"), latency_percentiles.alias("waits"))
        .select("day", "order_count", percentile_rows)
        .select("day", "percentile", "order_count", "wait_s")
    )


def count_open_orders(
    events: DataFrame, interval: int = MINUTE, within: int = PAYMENT_TIMEOUT_SECONDS
) -> DataFrame:
    """Count unpaid orders that have not yet timed out, at every multiple of ``interval`` seconds."""
    close_time = least("pay_s", col("create_s") + within)
    spans = (
        _get_created_orders(events)
        .groupBy(
            window_end(col("create_s") - 1, interval).alias("first_end"),
            window_end(close_time - 1, interval).alias("stop_end"),
        )
        .agg(count("*").alias("cnt"), F.min("create_s").alias("oldest"))
    )
    return (
        explode_windows(spans, interval)
        .groupBy(col("window_end").alias("minute_s"))
        .agg(
            F.sum("cnt").alias("open_orders"),
            F.max(col("window_end") - col("oldest")).alias("oldest_age_s"),
        )
    )


def _get_created_orders(events: DataFrame) -> DataFrame:
    return filter_not_null(
        aggregate_order_times(filter_valid_order_events(events)), "create_s"
    )


def _wait() -> Column:
    return col("pay_s") - col("create_s")
