"""Queries on order payment status and timeouts."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs import orders as jobs
from shoptide.plans import orders
from shoptide.queries.support import NUM_LOADS, run_job
from shoptide.session import new_scratch_path
from shoptide.sources.feeds import ORDERS
from shoptide.sources.loads import split_into_loads
from shoptide.sources.outputs import Outputs
from shoptide.sources.readers import read_stored_events


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one status per order creation event: paid within 15 minutes, or timed out."""
    outputs = run_job(jobs.order_timeouts, spark, data_dir, ORDERS.lines_table)
    return outputs.read("paid", "timeout")


def order_timeout_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``order_timeout_job`` statuses from stored order events in one batch."""
    return orders.detect_order_timeouts(read_stored_events(spark, data_dir, ORDERS))


def order_pay_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one of four statuses per order, allowing a payment to precede the creation event."""
    outputs = run_job(jobs.order_pay_status, spark, data_dir, ORDERS.lines_table)
    return outputs.read("paid", "exceptions")


def order_notices_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each creation and payment event with its outcome and the triggering input line."""
    outputs = run_job(jobs.order_notices, spark, data_dir, ORDERS.lines_table)
    return outputs.read("paid", "exceptions")


def order_deadline_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each order's status (paid or timed out), emitted only after its deadline."""
    return run_job(jobs.order_deadlines, spark, data_dir, ORDERS.table).read("verdicts")


def order_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current status of each order, merged from incremental loads."""
    output_dir = new_scratch_path(spark, "order_status")
    for load_df in split_into_loads(
        read_stored_events(spark, data_dir, ORDERS), NUM_LOADS
    ):
        jobs.merge_order_status(spark, load_df, output_dir)
    return Outputs(spark, output_dir).read("orders").drop("shelf")


def order_payment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize on-time, late and unpaid orders and payment latency by creation hour."""
    return orders.summarize_payments(read_stored_events(spark, data_dir, ORDERS))


def open_orders_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders awaiting payment at each minute."""
    return orders.count_open_orders(read_stored_events(spark, data_dir, ORDERS))


def approx_pay_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of order-to-payment latency."""
    return orders.estimate_payment_latency(read_stored_events(spark, data_dir, ORDERS))
