"""Queries that reconcile payments with receipts."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs import payments as jobs
from shoptide.plans import payments
from shoptide.queries.support import run_job
from shoptide.sources.feeds import ORDERS, RECEIPTS
from shoptide.sources.readers import read_stored_events

RAW_TABLES = (ORDERS.lines_table, RECEIPTS.lines_table)
TYPED_TABLES = (ORDERS.table, RECEIPTS.table)


def tx_interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval-join the payment and receipt streams on transaction ID, within five seconds."""
    return run_job(jobs.pair_receipts, spark, data_dir, *RAW_TABLES).read("pairs")


def tx_interval_join_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``tx_interval_join_job`` pairs from stored events in one batch."""
    return payments.interval_join_receipts(*_read_orders_and_receipts(spark, data_dir))


def tx_reconcile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify streaming transactions as matched, missing a receipt or missing a payment."""
    return run_job(jobs.reconcile, spark, data_dir, *RAW_TABLES).read(
        *payments.STATUSES
    )


def tx_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each payment and receipt with its outcome and the triggering input line."""
    return run_job(jobs.transaction_notices, spark, data_dir, *RAW_TABLES).read(
        *payments.NOTICE_STATUSES
    )


def tx_reconcile_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored transactions on transaction ID alone, with no time constraint."""
    return run_job(jobs.reconcile_by_id, spark, data_dir, *TYPED_TABLES).read(
        *payments.STATUSES
    )


def reconciliation_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize matched and unmatched transactions per day and payment channel."""
    return run_job(jobs.close_days, spark, data_dir, *TYPED_TABLES).read("summary")


def order_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each order from creation through payment to the provider's receipt."""
    return payments.build_settlements(*_read_orders_and_receipts(spark, data_dir))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders paid by multiple transactions, and transactions applied to multiple orders."""
    return payments.find_duplicate_payments(read_stored_events(spark, data_dir, ORDERS))


def _read_orders_and_receipts(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [read_stored_events(spark, data_dir, feed) for feed in (ORDERS, RECEIPTS)]
