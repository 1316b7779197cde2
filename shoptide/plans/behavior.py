"""User behavior analytics: impulse purchases, abandoned carts, funnels, sessions, daily counts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shoptide.functions.time import HOUR, MINUTE, calendar_day
from shoptide.operators.rows import filter_not_null
from shoptide.operators.sequences import (
    adjacent_pairs,
    followed_by,
    count_funnel_steps,
    merge_sessions,
    build_partial_sessions,
)

VIEW = "pv"
CART = "cart"
FAVOURITE = "fav"
BUY = "buy"

# Output column name for each behavior's count.
BEHAVIOR_COUNT_COLUMNS = {VIEW: "views", CART: "carts", FAVOURITE: "favs", BUY: "buys"}

SESSION_GAP = 30 * MINUTE


def is_behavior(behavior: str) -> Column:
    """Return a predicate that matches events with exactly this behavior."""
    return col("behavior") == behavior


def filter_page_views(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return page views where ``epoch_s`` and all ``required_cols`` are non-null."""
    return filter_not_null(events.filter(is_behavior(VIEW)), "epoch_s", *required_cols)


def behavior_counts(*behaviors: str) -> list[Column]:
    """Return count aggregates for the given behaviors, defaulting to all four."""
    return [
        count_if(is_behavior(behavior)).alias(BEHAVIOR_COUNT_COLUMNS[behavior])
        for behavior in behaviors or BEHAVIOR_COUNT_COLUMNS
    ]


def impulse_purchases(events: DataFrame, within: int = MINUTE) -> DataFrame:
    """Find views where the user's next event is a purchase less than ``within`` seconds later."""
    valid_events = filter_not_null(events, "user_id", "epoch_s")
    pairs = adjacent_pairs(
        valid_events,
        ["user_id"],
        is_behavior(VIEW),
        is_behavior(BUY),
        within,
        keep=["item_id"],
    )
    return pairs.select(
        col("first.seq").alias("view_seq"),
        col("second.seq").alias("buy_seq"),
        "user_id",
        col("first.item_id").alias("viewed_item_id"),
        col("second.item_id").alias("bought_item_id"),
        col("first.epoch_s").alias("view_s"),
        col("second.epoch_s").alias("buy_s"),
    )


def cart_outcomes(events: DataFrame, within: int = HOUR) -> DataFrame:
    """Label each add-to-cart ``bought`` if the user buys the item in time, else ``abandoned``."""
    keys = ["user_id", "item_id"]
    matches = followed_by(
        filter_not_null(events, *keys, "epoch_s"),
        keys,
        is_behavior(CART),
        is_behavior(BUY),
        within,
    )
    return matches.select(
        col("first.seq").alias("cart_seq"),
        *keys,
        col("first.epoch_s").alias("cart_s"),
        when(col("second").isNull(), "abandoned").otherwise("bought").alias("status"),
        col("second.seq").alias("buy_seq"),
        col("second.epoch_s").alias("buy_s"),
    )


def purchase_funnel(events: DataFrame) -> DataFrame:
    """Count the user-item pairs that reach each funnel step (view, cart, buy), per category."""
    steps = {
        "viewed": is_behavior(VIEW),
        "carted": is_behavior(CART),
        "bought": is_behavior(BUY),
    }
    valid_events = filter_not_null(events, "user_id", "item_id", "epoch_s")
    return count_funnel_steps(
        valid_events, ["user_id", "item_id", "category_id"], steps, by=["category_id"]
    )


def sessionise_events(events: DataFrame, gap: int = SESSION_GAP) -> DataFrame:
    """Group each user's events into sessions, split by more than ``gap`` seconds of inactivity."""
    partial_sessions = build_partial_sessions(
        filter_not_null(events, "user_id", "epoch_s"),
        ["user_id"],
        gap,
        session_count_aggregates(),
    )
    return merge_sessions(partial_sessions, ["user_id"], gap)


def session_count_aggregates() -> list[Column]:
    """Return aggregates that count a session's events, views and purchases."""
    return [count("*").alias("event_count"), *behavior_counts(VIEW, BUY)]


def item_daily_counts(events: DataFrame) -> DataFrame:
    """Count views, cart additions, favourites and purchases per UTC day and item."""
    return (
        filter_not_null(events, "item_id", "epoch_s")
        .filter(col("behavior").isin(*BEHAVIOR_COUNT_COLUMNS))
        .groupBy(calendar_day("epoch_s").alias("day"), "item_id")
        .agg(*behavior_counts())
    )


def add_daily_counts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Sum the daily item counts from two disjoint sets of events."""
    sum_aggs = (F.sum(name).alias(name) for name in BEHAVIOR_COUNT_COLUMNS.values())
    return fresh.unionByName(stored).groupBy("day", "item_id").agg(*sum_aggs)
