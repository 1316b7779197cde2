"""Login attack detection. Failures are consecutive only if no other event occurs between them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    some,
    struct,
    when,
)

from shoptide.functions.text import is_non_empty
from shoptide.functions.time import MINUTE
from shoptide.operators.graphs import connected_components
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.sequences import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    adjacent_pairs,
    find_consecutive_runs,
)
from shoptide.operators.skew import salted_join
from shoptide.operators.sliding import SlidingWindows, explode_windows
from shoptide.session import materialize, materialize_with_count

# Alert on two failures less than this many seconds apart, in arrival and event-time order respectively.
ARRIVAL_GAP = 2
PATTERN_GAP = 3

SPRAY_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=5 * MINUTE)


def is_failed_login() -> Column:
    """True for a failed login."""
    return col("event_type") == "fail"


def is_successful_login() -> Column:
    """True for a successful login."""
    return col("event_type") == "success"


def filter_valid_logins(logins: DataFrame) -> DataFrame:
    """Return logins with a non-null user ID and timestamp."""
    return filter_not_null(logins, "user_id", "epoch_s")


def find_failure_pairs_by_arrival(
    logins: DataFrame, gap: int = ARRIVAL_GAP
) -> DataFrame:
    """Pair consecutive failures in arrival order. An out-of-order pair matches regardless of ``gap``."""
    return adjacent_pairs(
        filter_valid_logins(logins),
        ["user_id"],
        is_failed_login(),
        is_failed_login(),
        gap,
        order=ARRIVAL_ORDER,
    )


def find_failure_pairs_by_event_time(
    logins: DataFrame, within: int = PATTERN_GAP
) -> DataFrame:
    """Pair consecutive failures in event-time order, regardless of arrival order."""
    return adjacent_pairs(
        filter_valid_logins(logins),
        ["user_id"],
        is_failed_login(),
        is_failed_login(),
        within,
    )


def pair_alerts(pairs: DataFrame) -> DataFrame:
    """Build one alert per pair of failures."""
    return pairs.select(
        col("second.seq").alias("last_seq"),
        "user_id",
        *_failure_time_columns("first", "second"),
        lit("Two failed logins in quick succession").alias("message"),
    )


def compare_failure_pair_rules(
    logins: DataFrame, gap: int = ARRIVAL_GAP, within: int = PATTERN_GAP
) -> DataFrame:
    """Return each failure pair, flagged as detected by arrival order, event-time order or both."""
    pairs = union(
        [
            find_failure_pairs_by_arrival(logins, gap).withColumn("arrival", lit(True)),
            find_failure_pairs_by_event_time(logins, within).withColumn(
                "arrival", lit(False)
            ),
        ]
    )
    return pairs.groupBy(
        col("first.seq").alias("first_seq"),
        col("second.seq").alias("last_seq"),
        "user_id",
        *_failure_time_columns("first", "second"),
    ).agg(
        some("arrival").alias("by_arrival"),
        some(~col("arrival")).alias("by_event_time"),
    )


def burst_alerts(fail_runs: DataFrame, min_fails: int = 2) -> DataFrame:
    """Build one alert per run of at least ``min_fails`` failures."""
    return fail_runs.filter(col("length") >= min_fails).select(
        col("first.seq").alias("first_seq"),
        "user_id",
        *_failure_time_columns("first", "last"),
        col("length").alias("fails"),
    )


def detect_failure_bursts(
    logins: DataFrame, gap: int = ARRIVAL_GAP, min_fails: int = 2
) -> DataFrame:
    """Return one alert per burst of consecutive failures spaced less than ``gap`` seconds apart."""
    return burst_alerts(
        find_consecutive_runs(
            filter_valid_logins(logins), ["user_id"], is_failed_login(), gap
        ),
        min_fails,
    )


def detect_password_spraying(
    logins: DataFrame, windows: SlidingWindows = SPRAY_WINDOWS, min_users: int = 5
) -> DataFrame:
    """Find IPs with failed logins on at least ``min_users`` accounts within one sliding window."""
    spans = (
        filter_valid_logins(logins)
        .filter(is_non_empty("ip") & (is_failed_login() | is_successful_login()))
        .select(
            "ip",
            when(is_failed_login(), col("user_id")).alias("failed_user"),
            *windows.span(),
        )
    )
    return (
        explode_windows(spans, windows.slide)
        .groupBy("window_end", "ip")
        .agg(
            count_distinct("failed_user").alias("failed_users"),
            count("failed_user").alias("fails"),
            count_if(col("failed_user").isNull()).alias("successes"),
        )
        .filter(col("failed_users") >= min_users)
    )


def detect_account_takeovers(
    logins: DataFrame, min_fails: int = 3, within: int = MINUTE
) -> DataFrame:
    """Find logins that directly follow a run of failures and are the user's first success from that IP."""
    valid_logins = filter_valid_logins(logins)
    is_within_limit = col("breaker.epoch_s") - col("last.epoch_s") < within
    failure_runs = (
        find_consecutive_runs(valid_logins, ["user_id"], is_failed_login())
        .filter((col("length") >= min_fails) & is_within_limit)
        .select(
            col("breaker.seq").alias("success_seq"),
            col("length").alias("fails"),
            col("first.epoch_s").alias("first_fail_s"),
        )
    )
    first_successes = (
        valid_logins.filter(is_successful_login() & is_non_empty("ip"))
        .groupBy("user_id", "ip")
        .agg(
            min_by("seq", struct(*EVENT_ORDER)).alias("success_seq"),
            F.min("epoch_s").alias("success_s"),
        )
    )
    return first_successes.join(failure_runs, "success_seq")


def cluster_users_by_failed_ip(logins: DataFrame) -> DataFrame:
    """Assign users to rings: connected components linked by failed logins from shared IPs."""
    failures = filter_not_null(logins, "user_id").filter(
        is_failed_login() & is_non_empty("ip")
    )
    edges = materialize(failures.select("user_id", "ip").distinct())
    members, member_count = materialize_with_count(
        connected_components(edges, "user_id", "ip")
    )
    # Each IP belongs to one component, so assign it to a single user to avoid double counting.
    ip_counts = (
        edges.groupBy("ip")
        .agg(F.min("user_id").alias("user_id"))
        .groupBy("user_id")
        .count()
    )
    component_stats = (
        members.join(ip_counts, "user_id", "left")
        .groupBy("component")
        .agg(
            F.min("user_id").alias("ring_id"),
            count("*").alias("ring_users"),
            F.sum("count").alias("ring_addresses"),
        )
    )
    return salted_join(
        members, component_stats, ["component"], lookup_rows=member_count
    ).drop("component")


def _failure_time_columns(first_col: str, last_col: str) -> list[Column]:
    return [
        col(first_col)["epoch_s"].alias("first_fail_s"),
        col(last_col)["epoch_s"].alias("last_fail_s"),
    ]
