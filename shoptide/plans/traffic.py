"""Page view and exact unique visitor counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, try_divide

from shoptide.functions.time import DAY, HOUR, MINUTE, calendar_day, floor_to
from shoptide.operators.grouping import count_distinct_by_window, aggregate_by_window
from shoptide.operators.rows import union
from shoptide.operators.sliding import SlidingWindows, sliding_distinct, sliding_means
from shoptide.plans.behavior import filter_page_views

TRAFFIC_WINDOWS = SlidingWindows(size=HOUR, slide=5 * MINUTE)


def page_views(page_views: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Count batch or streaming page views per window, returning ``(window_end, pv)``."""
    return aggregate_by_window(page_views, [], window_size, count("*").alias("pv"))


def count_unique_visitors(page_views: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Count distinct users in batch or streaming page views, returning ``(window_end, uv)``."""
    return count_distinct_by_window(page_views, [], window_size, "user_id", "uv")


def compute_sliding_traffic(
    events: DataFrame, windows: SlidingWindows = TRAFFIC_WINDOWS
) -> DataFrame:
    """Return ``(window_end, pv, uv)`` for each sliding window."""
    return sliding_distinct(filter_page_views(events), [], "user_id", windows).toDF(
        "window_end", "pv", "uv"
    )


def compute_mean_view_time(
    events: DataFrame, windows: SlidingWindows = TRAFFIC_WINDOWS
) -> DataFrame:
    """Average view timestamps per category to show where traffic is centered in each window."""
    return sliding_means(filter_page_views(events), ["category_id"], "epoch_s", windows)


def traffic_rollup(events: DataFrame) -> DataFrame:
    """Roll up page views and unique visitors by ``hour``, by UTC ``day`` and over ``all`` time.

    Each level is aggregated from the previous one, so the raw views are shuffled only once.
    """
    period_starts = {
        "hour": floor_to("period_start", HOUR),
        "day": floor_to("period_start", DAY),
        "all": None,
    }
    user_views = filter_page_views(events).select(
        col("epoch_s").alias("period_start"), "user_id", lit(1).alias("pv")
    )
    level_dfs = []
    for level, period_start in period_starts.items():
        period_cols = (
            [] if period_start is None else [period_start.alias("period_start")]
        )
        user_views = user_views.groupBy(*period_cols, "user_id").agg(
            F.sum("pv").alias("pv")
        )
        totals = user_views.groupBy(*user_views.columns[: len(period_cols)]).agg(
            coalesce(F.sum("pv"), lit(0)).alias("pv"), count("user_id").alias("uv")
        )
        level_dfs.append(totals.select(lit(level).alias("level"), "*"))
    return union(level_dfs).withColumn("views_per_visitor", try_divide("pv", "uv"))


def get_daily_visitors(events: DataFrame) -> DataFrame:
    """Return one ``(day, user_id)`` row for each UTC day on which a user viewed a page."""
    page_views = filter_page_views(events, "user_id")
    return page_views.select(calendar_day("epoch_s").alias("day"), "user_id").distinct()


def compute_visitor_retention(events: DataFrame) -> DataFrame:
    """Compute cohort retention by first-visit date (``cohort_day``) and offset (``days_later``)."""
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_day"))
    return (
        get_daily_visitors(events)
        .withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_day", datediff("day", "cohort_day").cast("long").alias("days_later")
        )
        .agg(count("*").alias("visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )
