"""Queries on ad clicks and click fraud."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs import ads as jobs
from shoptide.plans import ads, risk
from shoptide.queries.support import replay_in_loads, run_job
from shoptide.sources.feeds import AD_CLICK_ARRIVALS, AD_CLICKS, BEHAVIOR
from shoptide.sources.readers import read_stored_events


def ad_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream per-province counts of clicks within the cap (1-hour window, 5-second slide)."""
    outputs = run_job(
        jobs.ad_clicks_by_province, spark, data_dir, AD_CLICKS.lines_table
    )
    return outputs.read("counts")


def ad_province_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the ``ad_province_job`` counts from stored clicks in one batch."""
    return ads.clicks_by_province(read_stored_events(spark, data_dir, AD_CLICKS))


def ad_click_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number stored clicks per user, ad and day, and label each as passed, dropped or invalid."""
    return run_job(jobs.cap_stored_clicks, spark, data_dir, AD_CLICKS.table).read(
        *jobs.STATUSES
    )


def ad_cap_wall_clock_reset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap streaming clicks with a processing-time reset, so a fast replay counts as one day."""
    return run_job(jobs.cap_by_wall_clock, spark, data_dir, AD_CLICKS.table).read(
        *jobs.STATUSES
    )


def ad_cap_recorded_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap streaming clicks using the processing times recorded by the original consumer."""
    table = AD_CLICK_ARRIVALS.table
    outputs = run_job(
        jobs.cap_by_wall_clock, spark, data_dir, table, recorded_clock=True
    )
    return outputs.read(*jobs.STATUSES)


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one warning per user, ad and day with more than 100 clicks."""
    return ads.build_blacklist(read_stored_events(spark, data_dir, AD_CLICKS))


def stream_blacklist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the click fraud blacklist after upserting several incremental loads."""
    outputs = replay_in_loads(
        jobs.track_offenders, read_stored_events(spark, data_dir, AD_CLICKS)
    )
    return outputs.read("offenders").drop("bucket")


def ad_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily passed and dropped clicks by city, by province and overall."""
    return ads.geo_rollup(read_stored_events(spark, data_dir, AD_CLICKS))


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last passed click within a one-day lookback."""
    return ads.attribute_purchases(
        read_stored_events(spark, data_dir, BEHAVIOR),
        read_stored_events(spark, data_dir, AD_CLICKS),
    )


def traffic_without_blacklisted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hourly views and visitors with and without the users blacklisted that day."""
    return risk.compare_traffic_without_blacklisted(
        read_stored_events(spark, data_dir, BEHAVIOR),
        read_stored_events(spark, data_dir, AD_CLICKS),
    )
