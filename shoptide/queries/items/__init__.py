"""Queries on item popularity."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs import rankings
from shoptide.jobs.traffic import merge_item_counts
from shoptide.plans import estimates, items
from shoptide.queries.support import NUM_LOADS, run_job
from shoptide.session import new_scratch_path
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.loads import split_into_loads
from shoptide.sources.outputs import Outputs
from shoptide.sources.readers import read_stored_events


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three most viewed items from raw lines (1-hour window, 5-minute slide)."""
    return run_job(rankings.hot_items, spark, data_dir, BEHAVIOR.lines_table).read(
        "rankings"
    )


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``hot_items_job`` ranking from stored history and publish it by day."""
    return run_job(rankings.backfill_hot_items, spark, data_dir, BEHAVIOR.table).read(
        "rankings"
    )


def ranking_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's top three items as a text report."""
    return run_job(rankings.write_item_reports, spark, data_dir, BEHAVIOR.table).read(
        "reports"
    )


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three items per hour and category, with their share of category views."""
    return items.hot_items_by_category(read_stored_events(spark, data_dir, BEHAVIOR))


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each item's streaks of consecutive sliding windows in the top three."""
    return items.ranking_streaks(
        items.hot_items(read_stored_events(spark, data_dir, BEHAVIOR))
    )


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top three items by hour-over-hour growth in views."""
    return items.rising_items(read_stored_events(spark, data_dir, BEHAVIOR))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs repeatedly bought together (same user, same day), with their lift."""
    return items.bought_together(read_stored_events(spark, data_dir, BEHAVIOR))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items by PageRank over browsing transitions."""
    return items.browsing_rank(read_stored_events(spark, data_dir, BEHAVIOR))


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (items with at least 1% of a day's views) using a fixed-size sketch."""
    return estimates.heavy_hitter_items(read_stored_events(spark, data_dir, BEHAVIOR))


def item_daily_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per item and behavior, merged from incremental loads."""
    output_dir = new_scratch_path(spark, "item_counts")
    loads = split_into_loads(read_stored_events(spark, data_dir, BEHAVIOR), NUM_LOADS)
    for load_index, load_df in enumerate(loads):
        merge_item_counts(spark, load_df, output_dir, load=f"load-{load_index}")
    return Outputs(spark, output_dir).read("item_counts")
