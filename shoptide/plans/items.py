"""Item popularity: top-N rankings, ranking streaks, trending items, co-purchases and PageRank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lag, lit, when

from shoptide.functions.time import HOUR, MINUTE, calendar_day
from shoptide.operators.baskets import find_frequent_pairs
from shoptide.operators.graphs import pagerank
from shoptide.operators.grouping import aggregate_by_window
from shoptide.operators.ranking import format_ranking_report, top_n, window_top_n
from shoptide.operators.rows import filter_not_null
from shoptide.operators.sequences import adjacent_pairs
from shoptide.operators.sliding import SlidingWindows, count_spans
from shoptide.plans.behavior import BUY, SESSION_GAP, is_behavior, filter_page_views
from shoptide.session import materialize

ITEM_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)
TOP_ITEMS = 3


def hot_items(
    events: DataFrame, windows: SlidingWindows = ITEM_WINDOWS, top: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items per sliding window as ``(window_end, rank, item_id, cnt)``."""
    spans = count_spans(filter_page_views(events, "item_id"), ["item_id"], windows)
    return window_top_n(materialize(spans), "item_id", windows, top)


def item_report(ranking: DataFrame) -> DataFrame:
    """Format an item ranking as one text report per window."""
    return format_ranking_report(ranking, "item_id", label="item", unit="views")


def hot_items_by_category(
    events: DataFrame, window_size: int = HOUR, top: int = TOP_ITEMS
) -> DataFrame:
    """Return the most viewed items per window and category, with their ``share`` of its views."""
    group_keys = ["window_end", "category_id"]
    page_views = filter_page_views(events, "item_id")
    counts = aggregate_by_window(
        page_views, ["category_id", "item_id"], window_size, count("*").alias("cnt")
    )
    ranked = top_n(counts, group_keys, [desc("cnt"), "item_id"], top).alias("ranked")
    totals = aggregate_by_window(
        page_views, ["category_id"], window_size, count("*").alias("total")
    ).alias("totals")
    join_condition = [
        col(f"ranked.{name}").eqNullSafe(col(f"totals.{name}")) for name in group_keys
    ]
    return ranked.join(totals, join_condition).select(
        *(f"ranked.{name}" for name in group_keys),
        "rank",
        "item_id",
        "cnt",
        (col("cnt") / col("total")).alias("share"),
    )


def ranking_streaks(ranking: DataFrame, slide: int = ITEM_WINDOWS.slide) -> DataFrame:
    """Return each run of consecutive windows in which an item appears in ``ranking``."""
    # Gaps and islands: an item has at most one row per window, so the difference is constant within a streak.
    row_number = F.row_number().over(
        Window.partitionBy("item_id").orderBy("window_end")
    )
    return (
        ranking.withColumn(
            "streak", col("window_end") - row_number.cast("long") * slide
        )
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            count("*").alias("window_count"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def rising_items(
    events: DataFrame, window_size: int = HOUR, top: int = TOP_ITEMS
) -> DataFrame:
    """Return each window's items with the largest increase in views over the preceding window."""
    counts = aggregate_by_window(
        filter_page_views(events, "item_id"),
        ["item_id"],
        window_size,
        count("*").alias("cnt"),
    )
    item_window = Window.partitionBy("item_id").orderBy("window_end")
    is_consecutive = (
        lag("window_end").over(item_window) == col("window_end") - window_size
    )
    gains = (
        counts.withColumn(
            "prev_cnt", when(is_consecutive, lag("cnt").over(item_window))
        )
        .fillna({"prev_cnt": 0})
        .withColumn("gain", col("cnt") - col("prev_cnt"))
        .filter(col("gain") > 0)
    )
    ranked = top_n(gains, ["window_end"], [desc("gain"), "item_id"], top)
    return ranked.select("window_end", "rank", "item_id", "cnt", "prev_cnt", "gain")


def bought_together(events: DataFrame) -> DataFrame:
    """Return item pairs found in at least two baskets, each one user's purchases on one UTC day."""
    purchases = filter_not_null(
        events.filter(is_behavior(BUY)), "user_id", "item_id", "epoch_s"
    )
    purchases_with_day = purchases.withColumn("day", calendar_day("epoch_s"))
    return find_frequent_pairs(purchases_with_day, ["user_id", "day"], "item_id")


def browsing_rank(
    events: DataFrame, session_gap: int = SESSION_GAP, damping: float = 0.85
) -> DataFrame:
    """Run PageRank on transitions between consecutive item views, returning ``(item_id, score)``."""
    page_views = filter_page_views(events, "user_id", "item_id")
    any_view = lit(True)
    edges = (
        adjacent_pairs(
            page_views,
            ["user_id"],
            any_view,
            any_view,
            session_gap + 1,
            keep=["item_id"],
        )
        .groupBy(
            col("first.item_id").alias("source"), col("second.item_id").alias("target")
        )
        .agg(count("*").alias("weight"))
        .filter(col("source") != col("target"))
    )
    nodes = page_views.select(col("item_id").alias("node")).distinct()
    return pagerank(nodes, edges, damping).withColumnRenamed("node", "item_id")
