"""User risk analysis across ad clicks, logins and shopping activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from shoptide.functions.text import is_non_empty
from shoptide.functions.time import HOUR, calendar_day
from shoptide.operators.graphs import nearest_sources
from shoptide.operators.grouping import aggregate_by_window
from shoptide.operators.rows import filter_not_null
from shoptide.plans.ads import DAILY_CAP, find_cap_violations
from shoptide.plans.behavior import BUY, VIEW, behavior_counts, filter_page_views
from shoptide.plans.logins import find_failure_pairs_by_event_time


def build_risk_profiles(
    clicks: DataFrame, logins: DataFrame, events: DataFrame, cap: int = DAILY_CAP
) -> DataFrame:
    """Build one row per user with click fraud or login alerts, enriched with shopping activity."""
    violation_counts = (
        find_cap_violations(clicks, cap)
        .groupBy("user_id")
        .agg(count("*").alias("ad_offences"))
    )
    alert_counts = (
        find_failure_pairs_by_event_time(logins)
        .groupBy("user_id")
        .agg(count("*").alias("login_alerts"))
    )
    activity = (
        filter_not_null(events, "epoch_s")
        .groupBy("user_id")
        .agg(*behavior_counts(VIEW, BUY))
    )
    count_cols = ["ad_offences", "login_alerts", "views", "buys"]
    flagged_users = violation_counts.join(alert_counts, "user_id", "full")
    return flagged_users.join(activity, "user_id", "left").fillna(0, count_cols)


def compare_traffic_without_blacklisted(
    events: DataFrame, clicks: DataFrame, cap: int = DAILY_CAP
) -> DataFrame:
    """Count hourly views and visitors with and without users over the click cap that UTC day."""
    blacklisted = find_cap_violations(clicks, cap).select(
        "user_id", "day", lit(True).alias("listed")
    )
    not_blacklisted = col("listed").isNull()
    return (
        aggregate_by_window(
            filter_page_views(events), ["user_id"], HOUR, count("*").alias("views")
        )
        .withColumn("day", calendar_day(col("window_end") - HOUR))
        .join(blacklisted.distinct(), ["user_id", "day"], "left")
        .groupBy("window_end")
        .agg(
            F.sum("views").alias("pv"),
            count("user_id").alias("uv"),
            F.sum(when(not_blacklisted, col("views")).otherwise(0)).alias("clean_pv"),
            count(when(not_blacklisted, col("user_id"))).alias("clean_uv"),
        )
    )


def blacklist_proximity(
    clicks: DataFrame, logins: DataFrame, cap: int = DAILY_CAP
) -> DataFrame:
    """Find accounts connected to a blacklisted user by shared login IPs, with the hop count."""
    edges = filter_not_null(logins, "user_id").filter(is_non_empty("ip"))
    reachable_users = nearest_sources(
        edges, find_cap_violations(clicks, cap), "user_id", "ip"
    )
    return reachable_users.withColumnRenamed("source", "source_user_id")
