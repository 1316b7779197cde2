"""Reconcile payments against payment provider receipts.

Unless documented otherwise, a payment is any order event with a transaction ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnull,
    lit,
    nullif,
    stack,
    struct,
    when,
)

from shoptide.functions.text import is_non_empty
from shoptide.functions.time import EVENT_TIME, calendar_day
from shoptide.operators.arrivals import PAIRED, REPLACED, select_pair_member
from shoptide.operators.joins import interval_join
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.skew import salted_join
from shoptide.plans.orders import (
    PAYMENT_TIMEOUT_SECONDS,
    filter_valid_order_events,
    aggregate_order_times,
    is_pay_event,
    with_pay_status,
)
from shoptide.session import materialize

MATCH_TOLERANCE_SECONDS = 5
MATCHED = "matched"
UNMATCHED_PAY = "unmatched_pay"
UNMATCHED_RECEIPT = "unmatched_receipt"
STATUSES = (MATCHED, UNMATCHED_PAY, UNMATCHED_RECEIPT)
NOTICE_STATUSES = (*STATUSES, REPLACED)

RECONCILIATION_KEYS = ("tx_id", "own_case")
PAIR_TIME_COLUMNS = ("pay_s", "receipt_s")
PAIR_COLUMNS = (
    "pay_seq",
    "receipt_seq",
    "tx_id",
    "order_id",
    "pay_s",
    "pay_channel",
    "receipt_s",
)


def filter_valid_transactions(df: DataFrame) -> DataFrame:
    """Return order events or receipts with a non-empty transaction ID and a non-null timestamp."""
    return filter_not_null(df, "epoch_s").filter(is_non_empty("tx_id"))


def prepare_join_sides(
    payments: DataFrame, receipts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rename payment and receipt columns to match the joined output schema."""
    return (
        payments.drop("event_type").withColumnsRenamed(
            {"seq": "pay_seq", "epoch_s": "pay_s"}
        ),
        receipts.withColumnsRenamed({"seq": "receipt_seq", "epoch_s": "receipt_s"}),
    )


def interval_join_receipts(
    events: DataFrame,
    receipts: DataFrame,
    lower: int = -MATCH_TOLERANCE_SECONDS,
    upper: int = MATCH_TOLERANCE_SECONDS,
) -> DataFrame:
    """Join each payment on ``tx_id`` to all receipts from ``lower`` to ``upper`` seconds after it."""
    join_sides = prepare_join_sides(
        filter_valid_transactions(events), filter_valid_transactions(receipts)
    )
    return interval_join(
        *join_sides, ["tx_id"], PAIR_TIME_COLUMNS, lower, upper
    ).select(*PAIR_COLUMNS)


def reconcile(
    payments: DataFrame,
    receipts: DataFrame,
    tolerance: int | None = MATCH_TOLERANCE_SECONDS,
) -> DataFrame:
    """Match each transaction's earliest payment with its earliest receipt.

    If they are more than ``tolerance`` seconds apart, each is reported as unmatched. If
    ``tolerance`` is ``None``, they are matched on transaction ID alone.
    """
    earliest_records = (
        union_payments_and_receipts(payments, receipts)
        .groupBy(*RECONCILIATION_KEYS)
        .agg(*earliest_side_aggregates())
    )
    return judged_cases(earliest_records, tolerance)


def union_payments_and_receipts(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Union both inputs into rows with a ``pay`` or ``receipt`` struct.

    A receipt with a null transaction ID gets an ``own_case`` key so it is reconciled separately.
    """
    return union(
        [
            payments.select(
                *_streaming_time_columns(payments),
                "tx_id",
                _sortable_event_struct("order_id").alias("pay"),
            ),
            receipts.select(
                *_streaming_time_columns(receipts),
                "tx_id",
                _sortable_event_struct("pay_channel").alias("receipt"),
                _fallback_key(),
            ),
        ]
    )


def earliest_side_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest ``pay`` and ``receipt`` structs."""
    return [F.min("pay").alias("pay"), F.min("receipt").alias("receipt")]


def judged_cases(kept: DataFrame, tolerance: int | None) -> DataFrame:
    """Emit each transaction's earliest payment and receipt as one matched row or separate unmatched rows."""
    pay = col("pay")
    receipt = col("receipt")
    null_value = lit(None)
    lag = F.abs(receipt["epoch_s"] - pay["epoch_s"])
    exceeds_tolerance = lit(False) if tolerance is None else lag > tolerance
    cases = stack(
        lit(2),
        *(pay, when(exceeds_tolerance, null_value).otherwise(receipt)),
        *(null_value, when(exceeds_tolerance, receipt)),
    )
    status = (
        when(pay.isNull(), UNMATCHED_RECEIPT)
        .when(receipt.isNull(), UNMATCHED_PAY)
        .otherwise(MATCHED)
    )
    return (
        kept.select("tx_id", cases.alias("pay", "receipt"))
        .filter(pay.isNotNull() | receipt.isNotNull())
        .select(*_reconciliation_columns(pay, receipt, status, col("tx_id")))
    )


def prepare_transaction_arrivals(
    events: DataFrame, timeout: int = MATCH_TOLERANCE_SECONDS
) -> DataFrame:
    """Prepare order events (``feed`` 0) and receipts (1) for pairing on ``RECONCILIATION_KEYS``."""
    return events.filter((col("feed") == 1) | is_non_empty("tx_id")).select(
        "tx_id",
        _fallback_key(),
        "seq",
        "epoch_s",
        "order_id",
        "pay_channel",
        col("seq").alias("turn"),
        col("feed").alias("side"),
        col("feed").alias("half"),
        (col("epoch_s") + timeout).alias("deadline"),
    )


def transaction_notices(outcomes: DataFrame) -> DataFrame:
    """Build one notice per payment/receipt pairing outcome."""
    pay = select_pair_member(0)
    receipt = select_pair_member(1)
    outcome = col("outcome")
    status = (
        when(outcome == REPLACED, REPLACED)
        .when(outcome == PAIRED, MATCHED)
        .when(pay.isNull(), UNMATCHED_RECEIPT)
        .otherwise(UNMATCHED_PAY)
    )
    columns = _reconciliation_columns(pay, receipt, status, col("waiter.tx_id"))
    return outcomes.select(*columns, col("decided").alias("decided_seq"))


def reconcile_by_id(events: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return one row per transaction ID, unmatched only if its payment or receipt is missing."""
    reconciled = reconcile(
        filter_valid_transactions(events),
        filter_valid_transactions(receipts),
        tolerance=None,
    )
    return reconciled.select(
        "tx_id",
        "status",
        "order_id",
        "pay_s",
        "pay_channel",
        "receipt_s",
        _receipt_lag().alias("lag_s"),
    )


def reconcile_with_day(
    events: DataFrame, receipts: DataFrame, tolerance: int = MATCH_TOLERANCE_SECONDS
) -> DataFrame:
    """Reconcile transactions and add the payment's UTC ``day``, falling back to the receipt's."""
    reconciled = reconcile(
        filter_valid_transactions(events),
        filter_valid_transactions(receipts),
        tolerance,
    )
    return reconciled.withColumn("day", calendar_day(coalesce("pay_s", "receipt_s")))


def summarize_daily_reconciliation(reconciled: DataFrame) -> DataFrame:
    """Count reconciliation cases per day, status and payment channel, with the mean lag of matches."""
    return reconciled.groupBy("day", "status", "pay_channel").agg(
        count("*").alias("cases"), avg(_receipt_lag()).alias("mean_lag_s")
    )


def build_settlements(
    events: DataFrame,
    receipts: DataFrame,
    within: int = PAYMENT_TIMEOUT_SECONDS,
    tolerance: int = MATCH_TOLERANCE_SECONDS,
) -> DataFrame:
    """Derive each order's settlement status from its first payment and that transaction's first receipt."""
    first_tx_id = F.min(when(is_pay_event(), _sortable_event_struct("tx_id")))["tx_id"]
    orders = aggregate_order_times(
        filter_valid_order_events(events), nullif(first_tx_id, lit("")).alias("tx_id")
    )
    first_receipts = (
        filter_valid_transactions(receipts)
        .groupBy("tx_id")
        .agg(F.min(_sortable_event_struct("pay_channel")).alias("first"))
        .select("tx_id", "first.pay_channel", col("first.epoch_s").alias("receipt_s"))
    )
    settlement = (
        when(col("pay_s").isNull(), "no_payment")
        .when(col("receipt_s").isNull(), "no_receipt")
        .when(F.abs(_receipt_lag()) <= tolerance, "settled")
        .otherwise("out_of_tolerance")
    )
    return salted_join(
        with_pay_status(orders, within), first_receipts, ["tx_id"], "left"
    ).select(
        "order_id",
        "status",
        settlement.alias("settlement"),
        "create_s",
        "pay_s",
        "tx_id",
        "pay_channel",
        "receipt_s",
    )


def find_duplicate_payments(events: DataFrame) -> DataFrame:
    """Find orders paid by multiple transactions and transactions that pay for multiple orders."""
    order_tx_pairs = materialize(
        filter_not_null(
            filter_valid_transactions(events).filter(is_pay_event()), "order_id"
        )
        .groupBy("order_id", "tx_id")
        .agg(F.min("epoch_s").alias("first_pay_s"))
    )
    with_counts = order_tx_pairs
    for key, count_col in {"order_id": "order_txs", "tx_id": "tx_orders"}.items():
        duplicate_keys = (
            order_tx_pairs.groupBy(key)
            .agg(count("*").alias(count_col))
            .filter(col(count_col) > 1)
        )
        with_counts = salted_join(with_counts, duplicate_keys, [key], "left").fillna(
            {count_col: 1}
        )
    return with_counts.filter(greatest("order_txs", "tx_orders") > 1).select(
        "order_id", "tx_id", "order_txs", "tx_orders", "first_pay_s"
    )


def _reconciliation_columns(
    pay: Column, receipt: Column, status: Column, tx_id: Column
) -> list[Column]:
    return [
        pay["seq"].alias("pay_seq"),
        receipt["seq"].alias("receipt_seq"),
        status.alias("status"),
        tx_id.alias("tx_id"),
        pay["order_id"].alias("order_id"),
        pay["epoch_s"].alias("pay_s"),
        receipt["pay_channel"].alias("pay_channel"),
        receipt["epoch_s"].alias("receipt_s"),
    ]


def _sortable_event_struct(payload_col: str) -> Column:
    """Build a struct that sorts by event time, then by arrival order."""
    return struct("epoch_s", "seq", payload_col)


def _fallback_key() -> Column:
    return when(isnull("tx_id"), col("seq")).alias("own_case")


def _streaming_time_columns(df: DataFrame) -> list[str]:
    return [EVENT_TIME, "epoch_s"] if df.isStreaming else []


def _receipt_lag() -> Column:
    return col("receipt_s") - col("pay_s")
