"""Queries on the web server's access log."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.time import HOUR
from shoptide.jobs import rankings
from shoptide.plans import urls
from shoptide.queries.support import replay_in_loads, run_job
from shoptide.sources.feeds import REQUESTS
from shoptide.sources.readers import read_parsed_events, read_lines, table_path


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the five most requested URLs (10-minute window, 5-second slide)."""
    return run_job(rankings.hot_urls, spark, data_dir, REQUESTS.lines_table).read(
        "rankings"
    )


def hot_urls_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``hot_urls_job`` ranking from the stored log in one batch."""
    return urls.rank_hot_urls(read_parsed_events(spark, data_dir, REQUESTS))


def hot_urls_lateness_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's final URL ranking, excluding requests more than 70 seconds late."""
    return urls.rank_hot_urls_with_lateness(
        read_parsed_events(spark, data_dir, REQUESTS)
    )


def hot_urls_live_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving table of URL rankings after upserting several incremental loads."""
    lines = read_lines(spark, table_path(data_dir, REQUESTS.lines_table))
    outputs = replay_in_loads(
        rankings.serve_hot_urls, lines, partition_seconds=6 * HOUR
    )
    return outputs.read("rankings").drop("period")


def url_section_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, distinct IPs and distinct paths per hour and site section."""
    return urls.compute_section_traffic(read_parsed_events(spark, data_dir, REQUESTS))


def crawler_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that sent more than 60 requests in any one-minute window."""
    return urls.detect_crawler_ips(read_parsed_events(spark, data_dir, REQUESTS))
