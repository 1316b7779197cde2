"""Approximate unique visitors and frequent items using bounded-size bitmaps and sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    date_add,
    explode,
    inline,
    lit,
    sequence,
    struct,
    theta_sketch_estimate,
    when,
)

from shoptide.functions.bitmaps import (
    BITMAP_BITS,
    HASH_MULTIPLIER,
    slot_bit_mask,
    bitmap_slot,
    word_index,
)
from shoptide.functions.time import HOUR, calendar_day, window_end
from shoptide.operators.grouping import aggregate_by_window
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.sketches import (
    distinct_sketch,
    find_frequent_values,
    union_sketches,
    estimate_overlaps,
)
from shoptide.operators.timeline import Timeline
from shoptide.plans.behavior import filter_page_views

AUDITED_SIZES = (2**6, 2**12, 2**20, BITMAP_BITS)


def assign_bitmap_slots(
    page_views: DataFrame,
    window_size: int = HOUR,
    num_bits: int = BITMAP_BITS,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Hash each page view's user to one bitmap slot, returning ``(seq, window_end, slot)``."""
    return filter_not_null(page_views, "user_id").select(
        "seq",
        window_end("epoch_s", window_size).alias("window_end"),
        bitmap_slot("user_id", num_bits, multiplier).alias("slot"),
    )


def build_visitor_bitmaps(slots: DataFrame) -> DataFrame:
    """Return the non-zero words of each window's bitmap as ``(window_end, word, occupied)``."""
    slot = col("slot")
    words = slots.groupBy("window_end", word_index(slot).alias("word"))
    return words.agg(bit_or(slot_bit_mask(slot)).alias("occupied"))


def merge_bitmaps(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge two sets of visitor bitmaps with a bitwise OR."""
    words = fresh.unionByName(stored).groupBy("window_end", "word")
    return words.agg(bit_or("occupied").alias("occupied"))


def count_bitmap_visitors(bitmaps: DataFrame) -> DataFrame:
    """Count set bits per window as ``(window_end, uv)``. Users whose hashes collide count once."""
    return bitmaps.groupBy("window_end").agg(F.sum(bit_count("occupied")).alias("uv"))


def running_visitor_counts(
    slots: DataFrame, prior_bitmaps: DataFrame | None = None
) -> DataFrame:
    """Return the window's running bitmap count at each page view as ``(seq, window_end, uv)``.

    ``prior_bitmaps``, if given, covers the views that arrived before every row in ``slots``.
    """
    slot = col("slot")
    first_seen = slots.groupBy("window_end", "slot").agg(F.min("seq").alias("seq"))
    increments = first_seen.withColumn("uv", lit(1))
    if prior_bitmaps is not None:
        is_new = coalesce("occupied", lit(0)).bitwiseAND(slot_bit_mask(slot)) == 0
        indexed = increments.withColumn("word", word_index(slot))
        joined = indexed.join(prior_bitmaps, ["window_end", "word"], "left")
        initial_counts = count_bitmap_visitors(prior_bitmaps).withColumn(
            "seq", lit(-(2**63))
        )
        increments = union([joined.filter(is_new), initial_counts])
    view_rows = slots.select(
        "seq", "window_end", lit(0).alias("uv"), lit(1).alias("reads")
    )
    combined = union(
        [view_rows, increments.select("seq", "window_end", "uv", lit(0).alias("reads"))]
    )
    timeline = Timeline.of(combined, ["window_end"], ["seq", "reads"], like=view_rows)
    running_counts = timeline.running_sum("so_far", col("uv")).rows.filter(
        col("reads") == 1
    )
    return running_counts.select("seq", "window_end", col("so_far").alias("uv"))


def measure_bitmap_collisions(
    events: DataFrame,
    bitmap_sizes: Sequence[int] = AUDITED_SIZES,
    window_size: int = HOUR,
    multiplier: int = HASH_MULTIPLIER,
) -> DataFrame:
    """Measure the visitor undercount caused by hash collisions, per window and bitmap size."""
    visitors = aggregate_by_window(
        filter_page_views(events, "user_id"), ["user_id"], window_size, count("*")
    )
    slots = (
        struct(lit(num_bits).cast("long"), bitmap_slot("user_id", num_bits, multiplier))
        for num_bits in bitmap_sizes
    )
    return (
        visitors.select("window_end", inline(array(*slots)).alias("bits", "slot"))
        .groupBy("window_end", "bits", "slot")
        .count()
        .groupBy("window_end", "bits")
        .agg(count("*").alias("slots"), F.sum("count").alias("uv"))
        .withColumn("lost", col("uv") - col("slots"))
    )


def estimate_unique_visitors(
    page_views: DataFrame, window_size: int = HOUR
) -> DataFrame:
    """Return ``(window_end, pv, uv_estimate)`` from batch or streaming page views."""
    estimate = theta_sketch_estimate(distinct_sketch("user_id"))
    return aggregate_by_window(
        page_views,
        [],
        window_size,
        count("*").alias("pv"),
        estimate.alias("uv_estimate"),
    )


def build_audience_sketches(events: DataFrame) -> DataFrame:
    """Build a distinct-user sketch per category and UTC day as ``(category_id, day, sketch)``."""
    return (
        filter_page_views(events, "user_id", "category_id")
        .groupBy("category_id", calendar_day("epoch_s").alias("day"))
        .agg(distinct_sketch("user_id").alias("sketch"))
    )


def merge_audiences(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge two sets of audience sketches. The merge is idempotent."""
    sketches = fresh.unionByName(stored).groupBy("category_id", "day")
    return sketches.agg(union_sketches("sketch").alias("sketch"))


def category_reach(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate each category's visitors per day and over the trailing ``days``, including that day."""
    day_offset = explode(sequence(lit(0), lit(days - 1))).alias("age")
    daily_estimate = when(col("age") == 0, theta_sketch_estimate("sketch"))
    return (
        sketches.select("*", day_offset)
        .groupBy("category_id", date_add("day", "age").alias("day"))
        .agg(
            F.max(daily_estimate).alias("day_visitors"),
            theta_sketch_estimate(union_sketches("sketch")).alias("week_visitors"),
        )
        .filter(col("day_visitors").isNotNull())
    )


def audience_overlap(events: DataFrame) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of categories."""
    page_views = filter_page_views(events, "user_id", "category_id")
    audiences = page_views.groupBy("category_id").agg(
        distinct_sketch("user_id").alias("sketch")
    )
    return estimate_overlaps(audiences, "category_id").toDF(
        "category_a", "category_b", "both_estimate", "either_estimate"
    )


def heavy_hitter_items(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return items with at least ``min_share`` of a UTC day's views, with estimated view counts."""
    views_with_day = filter_page_views(events, "item_id").withColumn(
        "day", calendar_day("epoch_s")
    )
    return find_frequent_values(views_with_day, ["day"], "item_id", min_share).toDF(
        "day", "item_id", "views_estimate", "day_views"
    )
