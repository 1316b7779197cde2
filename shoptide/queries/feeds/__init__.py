"""Queries on feed ingestion, validation and publishing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from shoptide.jobs import feeds as jobs
from shoptide.jobs.reports import daily_report
from shoptide.queries.support import run_job
from shoptide.session import new_scratch_path
from shoptide.sources.feeds import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    ORDERS,
    RECEIPTS,
    REQUESTS,
    TEXT_FEEDS,
    Feed,
)
from shoptide.sources.lines import STATUS_ACCEPTED
from shoptide.sources.loads import split_into_loads
from shoptide.sources.readers import read_lines, table_path


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest behavior lines, returning each line's status and, if accepted, its typed fields."""
    return _run_ingestion(spark, data_dir, BEHAVIOR)


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest access log lines, returning each line's status and, if accepted, its typed fields."""
    return _run_ingestion(spark, data_dir, REQUESTS)


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ad click lines, returning each line's status and, if accepted, its typed fields."""
    return _run_ingestion(spark, data_dir, AD_CLICKS)


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest login lines, returning each line's status and, if accepted, its typed fields."""
    return _run_ingestion(spark, data_dir, LOGINS)


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order lines, returning each line's status and, if accepted, its typed fields."""
    return _run_ingestion(spark, data_dir, ORDERS)


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest receipt lines, returning each line's status and, if accepted, its typed fields."""
    return _run_ingestion(spark, data_dir, RECEIPTS)


def feed_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw feed passes the data quality checks required for publishing."""
    return jobs.validate_feeds(spark, data_dir, new_scratch_path(spark, "gate")).read(
        "report"
    )


def publish_behavior_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish behavior events as text records to a directory-backed topic and read them back."""
    topic_dir = new_scratch_path(spark, "topic")
    output_dir = new_scratch_path(spark, "publish")
    jobs.publish_behavior(
        spark, table_path(data_dir, BEHAVIOR.table), topic_dir, output_dir
    )
    return spark.read.text(topic_dir)


def behavior_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the behavior history after merging in new lines as two incremental loads."""
    output_dir = new_scratch_path(spark, "history")
    outputs = jobs.seed_history(spark, table_path(data_dir, BEHAVIOR.table), output_dir)
    for load_df in split_into_loads(
        read_lines(spark, table_path(data_dir, BEHAVIOR.lines_table)), 2
    ):
        jobs.merge_into_history(spark, load_df, output_dir)
    return outputs.read("history")


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order rows and rows too late for live jobs, per feed and day."""
    return jobs.audit_lateness(
        spark, data_dir, new_scratch_path(spark, "lateness")
    ).read("summary")


def daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily traffic, click fraud, login alerts, orders and transactions from raw feeds."""
    return run_job(daily_report, spark, data_dir, *TEXT_FEEDS).read("report")


def _run_ingestion(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    outputs = run_job(
        jobs.ingest, spark, data_dir, feed.lines_table, feed=feed.lines_table
    )
    status = coalesce("reason", lit(STATUS_ACCEPTED)).alias("status")
    return outputs.read("events", "rejects").select("seq", status, *feed.fields)
