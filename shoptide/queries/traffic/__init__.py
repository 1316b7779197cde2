"""Queries on page views and unique visitors, both exact and approximate."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs import traffic as jobs
from shoptide.plans import estimates, traffic
from shoptide.plans.behavior import filter_page_views
from shoptide.queries.support import run_job
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.readers import read_stored_events

# The measurements table has timezone-naive timestamps; the explicit schema reads them as UTC.
MEASUREMENTS_TABLE = "events"
MEASUREMENT_SCHEMA = (
    "event_id bigint, ts timestamp_ltz, user_id bigint, event_type string, "
    "value double, props string"
)


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly page view counts from raw lines."""
    return run_job(jobs.page_views, spark, data_dir, BEHAVIOR.lines_table).read(
        "page_views"
    )


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream exact hourly unique visitor counts from raw lines."""
    return run_job(jobs.unique_visitors, spark, data_dir, BEHAVIOR.lines_table).read(
        "visitors"
    )


def traffic_board_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing hour's views, visitors and top items as of window close."""
    return run_job(jobs.traffic_board, spark, data_dir, BEHAVIOR.lines_table).read(
        "board"
    )


def bitmap_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hourly unique visitor estimates from raw lines using a single-hash bitmap."""
    return run_job(jobs.bitmap_visitors, spark, data_dir, BEHAVIOR.lines_table).read(
        "visitors"
    )


def running_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each page view with the running bitmap visitor count for its hour."""
    outputs = run_job(
        jobs.bitmap_visitors, spark, data_dir, BEHAVIOR.lines_table, every_view=True
    )
    return outputs.read("running")


def running_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored page view with the running bitmap visitor count for its hour."""
    page_views = filter_page_views(read_stored_events(spark, data_dir, BEHAVIOR))
    return estimates.running_visitor_counts(estimates.assign_bitmap_slots(page_views))


def bitmap_size_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly visitor undercount caused by hash collisions at four bitmap sizes."""
    return estimates.measure_bitmap_collisions(
        read_stored_events(spark, data_dir, BEHAVIOR)
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up page views and exact unique visitors by hour, by day and overall."""
    return traffic.traffic_rollup(read_stored_events(spark, data_dir, BEHAVIOR))


def sliding_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count page views and exact unique visitors (1-hour window, 5-minute slide)."""
    return traffic.compute_sliding_traffic(
        read_stored_events(spark, data_dir, BEHAVIOR)
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily visitor retention by first-visit cohort."""
    return traffic.compute_visitor_retention(
        read_stored_events(spark, data_dir, BEHAVIOR)
    )


def windowed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean view timestamp per category (1-hour window, 5-minute slide)."""
    return traffic.compute_mean_view_time(read_stored_events(spark, data_dir, BEHAVIOR))


def stream_windowed_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the mean value per event type (1-hour window, 5-minute slide)."""
    return run_job(
        jobs.windowed_means,
        spark,
        data_dir,
        MEASUREMENTS_TABLE,
        schema=MEASUREMENT_SCHEMA,
        timestamp="ts",
        measure="value",
        keys=["event_type"],
    ).read("means")


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream approximate hourly unique visitor counts, keeping one sketch per hour in state."""
    return run_job(jobs.estimate_visitors, spark, data_dir, BEHAVIOR.table).read(
        "visitors"
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and seven-day unique visitors per category from stored daily sketches."""
    outputs = run_job(jobs.summarise_audiences, spark, data_dir, BEHAVIOR.table)
    return estimates.category_reach(outputs.read("audiences"))


def approx_returning_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify daily visitors as new or returning using a Bloom filter of prior days' visitors."""
    return run_job(jobs.flag_returning_visitors, spark, data_dir, BEHAVIOR.table).read(
        "visitors"
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of visitors shared by each pair of categories."""
    return estimates.audience_overlap(read_stored_events(spark, data_dir, BEHAVIOR))
