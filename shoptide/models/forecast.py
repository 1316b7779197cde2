"""Forecasts the next day's hourly page views per category."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    nth_value,
    pmod,
    posexplode,
    when,
)

from shoptide.functions.time import DAY, HOUR, floor_div
from shoptide.plans.behavior import filter_page_views
from shoptide.session import materialize_with_metrics

HOURS = range(DAY // HOUR)

# Number of each category's busiest hours to treat as potential one-off spikes.
SPIKES = 4


def hourly_forecast(
    events: DataFrame, cutoff: int, daily_fade: float = 0.85
) -> DataFrame:
    """Return ``(category_id, window_end, pv, forecast)`` for the 24 hours starting at ``cutoff``.

    Views are modelled as a per-category daily level times an hourly profile shared by all
    categories. This Poisson model is fitted in closed form from its marginals, with weights
    decaying by a factor of ``daily_fade`` per day. Outliers far above a category's usual peak, such
    as promotions or crawler traffic, are capped. Hours with no baseline for that cap contribute to
    the profile only if there are no others. ``pv`` is the actual count, included for evaluation.
    """
    seconds_since_cutoff = col("epoch_s") - cutoff
    day, hour = col("day"), col("hour")
    weighted_views = when(
        day < 0, least("pv", "ceiling") * F.pow(lit(daily_fade), -day - 1)
    )
    counts_df, metrics = materialize_with_metrics(
        filter_page_views(events, "category_id")
        .filter(seconds_since_cutoff < DAY)
        .groupBy(
            "category_id",
            floor_div(seconds_since_cutoff, DAY).alias("day"),
            floor_div(pmod(seconds_since_cutoff, lit(DAY)), HOUR).alias("hour"),
        )
        .agg(count("*").alias("pv"))
        .withColumn("ceiling", 2 * _recurring_peak(when(day < 0, col("pv")))),
        first_day=F.min(day),
        checked=_hourly_sums(when(col("ceiling").isNotNull(), weighted_views)),
        all=_hourly_sums(weighted_views),
    )
    hourly_totals = metrics["checked"] if any(metrics["checked"]) else metrics["all"]
    total_day_weight = sum(
        daily_fade**age for age in range(-(metrics["first_day"] or 0))
    )
    scale = sum(hourly_totals) * total_day_weight or 1.0
    profile = posexplode(lit([total / scale for total in hourly_totals])).alias(
        "hour", "factor"
    )

    levels_df = (
        counts_df.filter(day < 0)
        .groupBy("category_id")
        .agg(F.sum(weighted_views).alias("level"))
    )
    return (
        levels_df.select("*", profile)
        .join(counts_df.filter(day == 0), ["category_id", "hour"], "left")
        .select(
            "category_id",
            (cutoff + (hour.cast("long") + 1) * HOUR).alias("window_end"),
            coalesce("pv", lit(0)).alias("pv"),
            (col("level") * col("factor")).alias("forecast"),
        )
    )


def _hourly_sums(hourly_views: Column) -> Column:
    sums = (F.sum(when(col("hour") == hour, hourly_views)) for hour in HOURS)
    return array(*(coalesce(total, lit(0.0)) for total in sums))


def _recurring_peak(past_views: Column) -> Column:
    """Return a category's peak hourly views excluding spikes, or null if history is insufficient.

    This is the greater of the highest count reached in the same hour on two days and the highest
    count after excluding the top ``SPIKES`` hours.
    """

    def nth_largest(n: int, *partition_cols: str) -> Column:
        ordered_window = Window.partitionBy("category_id", *partition_cols).orderBy(
            past_views.desc()
        )
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return nth_value(past_views, n).over(unbounded_window)

    return greatest(nth_largest(SPIKES + 1), nth_largest(2, "hour"))
