"""Queries on failed logins and account risk."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs import logins as jobs
from shoptide.plans import logins, risk
from shoptide.queries.support import run_job
from shoptide.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS
from shoptide.sources.readers import read_stored_events


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for two consecutive failures within two seconds, in arrival order."""
    return run_job(jobs.login_fail_pairs, spark, data_dir, LOGINS.lines_table).read(
        "alerts"
    )


def login_fail_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts for two consecutive failures within three seconds, in event-time order."""
    return run_job(jobs.login_fail_pattern, spark, data_dir, LOGINS.lines_table).read(
        "alerts"
    )


def stream_login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream one alert per burst of failed logins, emitted after the burst ends."""
    return run_job(jobs.login_fail_bursts, spark, data_dir, LOGINS.lines_table).read(
        "alerts"
    )


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst of failures in the stored logins."""
    return logins.detect_failure_bursts(read_stored_events(spark, data_dir, LOGINS))


def login_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find failure pairs in the stored logins, in both arrival order and event-time order."""
    return logins.compare_failure_pair_rules(
        read_stored_events(spark, data_dir, LOGINS)
    )


def login_spray_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect password spraying: IPs with failures on five or more accounts within ten minutes."""
    return logins.detect_password_spraying(read_stored_events(spark, data_dir, LOGINS))


def account_takeover_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect successful logins from a new IP immediately after three or more failures."""
    return logins.detect_account_takeovers(read_stored_events(spark, data_dir, LOGINS))


def login_fail_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts connected by failed logins from shared IPs."""
    return logins.cluster_users_by_failed_ip(
        read_stored_events(spark, data_dir, LOGINS)
    )


def blacklist_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts connected by shared login IPs to a user blacklisted for click fraud."""
    return risk.blacklist_proximity(
        read_stored_events(spark, data_dir, AD_CLICKS),
        read_stored_events(spark, data_dir, LOGINS),
    )


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize click fraud, login alerts and shopping activity in one row per flagged user."""
    return risk.build_risk_profiles(
        *(
            read_stored_events(spark, data_dir, feed)
            for feed in (AD_CLICKS, LOGINS, BEHAVIOR)
        )
    )
