"""Daily click capping to limit ad fraud, and reports on the clicks that pass the cap.

The first ``cap`` clicks per user, ad and day pass, in arrival order. A passed click is never
retracted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    lit,
    min_by,
    when,
)

from shoptide.functions.time import DAY, HOUR, calendar_day
from shoptide.operators.joins import as_of_join
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.sliding import SlidingWindows, sliding_counts
from shoptide.operators.timeline import Timeline
from shoptide.plans.behavior import BUY, is_behavior
from shoptide.session import materialize

DAILY_CAP = 100
CAP_KEYS = ("user_id", "ad_id", "day")
PASSED = "passed"
DROPPED = "dropped"
INVALID = "invalid"
AD_WINDOWS = SlidingWindows(size=HOUR, slide=5)


def filter_valid_clicks(clicks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Keep clicks with a non-null user, ad and timestamp, and add their ``day`` in ``timezone``."""
    valid_clicks = filter_not_null(clicks, "user_id", "ad_id", "epoch_s")
    return valid_clicks.withColumn("day", calendar_day("epoch_s", timezone))


def number_clicks(clicks: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Return valid clicks with a ``click_number`` per user, ad and day, in arrival order."""
    timeline = Timeline.of(filter_valid_clicks(clicks, timezone), CAP_KEYS, ["seq"])
    return timeline.running_sum("click_number", lit(1)).rows


def cap_status(cap: int) -> Column:
    """Classify a click as passed, dropped or invalid based on its ``click_number``."""
    click_number = col("click_number")
    return (
        when(click_number <= cap, PASSED)
        .when(click_number > cap, DROPPED)
        .otherwise(INVALID)
    )


def warning_message(cap: int) -> Column:
    """Return the ``message`` column for a blacklist warning."""
    return lit(f"More than {cap} clicks on one ad in one day").alias("message")


def apply_click_cap(
    clicks: DataFrame, cap: int = DAILY_CAP, timezone: str = "UTC"
) -> DataFrame:
    """Add ``click_number`` and ``status`` (passed, dropped or invalid) to every click."""
    invalid_clicks = clicks.filter(
        "user_id IS NULL OR ad_id IS NULL OR epoch_s IS NULL"
    )
    all_clicks = union([number_clicks(clicks, timezone).drop("day"), invalid_clicks])
    return all_clicks.withColumn("status", cap_status(cap))


def filter_passed_clicks(
    clicks: DataFrame, cap: int = DAILY_CAP, timezone: str = "UTC"
) -> DataFrame:
    """Return the valid clicks within the daily cap."""
    return number_clicks(clicks, timezone).filter(col("click_number") <= cap)


def build_blacklist(
    clicks: DataFrame, cap: int = DAILY_CAP, timezone: str = "UTC"
) -> DataFrame:
    """Return one warning per user, ad and day over the cap, as of the first dropped click."""
    return (
        number_clicks(clicks, timezone)
        .filter(col("click_number") > cap)
        .groupBy(*CAP_KEYS)
        .agg(
            F.min("seq").alias("warning_seq"),
            min_by("epoch_s", "seq").alias("warning_s"),
            F.max("click_number").alias("click_count"),
            warning_message(cap),
        )
    )


def find_cap_violations(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Return ``(user_id, ad_id, day, clicks)`` for the groups that exceed the cap.

    Unlike :func:`build_blacklist`, this does not need to order the clicks.
    """
    counts = (
        filter_valid_clicks(clicks).groupBy(*CAP_KEYS).agg(count("*").alias("clicks"))
    )
    return counts.filter(col("clicks") > cap)


def summarise_violations_by_user(
    violations: DataFrame, cap: int = DAILY_CAP
) -> DataFrame:
    """Aggregate cap violations to one row per user."""
    return violations.groupBy("user_id").agg(
        count("*").alias("offences"),
        count_distinct("ad_id").alias("ads"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum(col("clicks") - cap).alias("dropped_clicks"),
    )


def clicks_by_province(
    clicks: DataFrame, windows: SlidingWindows = AD_WINDOWS, cap: int = DAILY_CAP
) -> DataFrame:
    """Count passed clicks per sliding window, returning ``(window_end, province, cnt)``."""
    return sliding_counts(filter_passed_clicks(clicks, cap), ["province"], windows)


def geo_rollup(clicks: DataFrame, cap: int = DAILY_CAP) -> DataFrame:
    """Roll up daily click metrics at the city, province and overall levels.

    Counts passed clicks, dropped clicks and distinct users with at least one passed click.
    """
    within_cap = col("click_number") <= cap
    user_counts = (
        number_clicks(clicks)
        .groupBy("day", "province", "city", "user_id")
        .agg(count_if(within_cap).alias(PASSED), count_if(~within_cap).alias(DROPPED))
    )
    group_cols = ["day", "province", "city"]
    level = (
        when(grouping("province") == 1, "day")
        .when(grouping("city") == 1, "province")
        .otherwise("city")
    )
    return (
        user_counts.groupingSets(
            [group_cols, group_cols[:2], group_cols[:1]], *group_cols
        )
        .agg(
            level.alias("level"),
            F.sum(PASSED).alias(PASSED),
            F.sum(DROPPED).alias(DROPPED),
            count_distinct(when(col(PASSED) > 0, col("user_id"))).alias("users"),
        )
        .select("day", "level", "province", "city", PASSED, DROPPED, "users")
    )


def attribute_purchases(
    events: DataFrame, clicks: DataFrame, lookback: int = DAY, cap: int = DAILY_CAP
) -> DataFrame:
    """Attribute each purchase to the user's last passed click within ``lookback``, if any."""
    purchases = filter_not_null(events.filter(is_behavior(BUY)), "user_id", "epoch_s")
    passed_clicks = filter_passed_clicks(clicks, cap).select(
        "seq", "user_id", "ad_id", "province", "epoch_s"
    )
    matched = as_of_join(
        purchases.select("seq", "user_id", "item_id", "epoch_s"),
        materialize(passed_clicks),
        ["user_id"],
        lookback,
    )
    return matched.select(
        col("seq").alias("buy_seq"),
        "user_id",
        "item_id",
        col("epoch_s").alias("buy_s"),
        col("match.seq").alias("click_seq"),
        "match.ad_id",
        "match.province",
        col("match.epoch_s").alias("click_s"),
    )
