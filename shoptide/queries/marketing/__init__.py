"""Queries on app marketing."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs import marketing as jobs
from shoptide.plans import marketing
from shoptide.queries.support import run_job
from shoptide.sources.feeds import MARKETING
from shoptide.sources.readers import read_stored_events


def marketing_by_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream event counts per channel and behavior (1-hour window, 10-second slide)."""
    return run_job(jobs.marketing_by_channel, spark, data_dir, MARKETING.table).read(
        "counts"
    )


def marketing_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream total event counts across all channels (1-hour window, 10-second slide)."""
    return run_job(jobs.marketing_total, spark, data_dir, MARKETING.table).read(
        "counts"
    )


def marketing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-channel and total counts from stored history as a two-level rollup."""
    return run_job(jobs.backfill_marketing, spark, data_dir, MARKETING.table).read(
        "counts"
    )


def stream_marketing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour, channel and behavior after deduplicating redeliveries."""
    outputs = run_job(
        jobs.marketing_without_redeliveries, spark, data_dir, MARKETING.table
    )
    return outputs.read("counts")


def marketing_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's users who reach the download, install and uninstall funnel stages."""
    return marketing.build_channel_funnel(
        read_stored_events(spark, data_dir, MARKETING)
    )


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each install to the user's last click within a one-day lookback."""
    return marketing.attribute_installs(read_stored_events(spark, data_dir, MARKETING))


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect: the share of installs lost if it were removed."""
    return marketing.compute_channel_removal_effects(
        read_stored_events(spark, data_dir, MARKETING)
    )
