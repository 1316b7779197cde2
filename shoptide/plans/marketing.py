"""App marketing: promotion activity per channel and install attribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, lit, stack, substr, when

from shoptide.functions.time import DAY, HOUR, floor_div
from shoptide.operators.grouping import count_distinct_by_window
from shoptide.operators.joins import as_of_join
from shoptide.operators.markov import removal_effects
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.sequences import count_funnel_steps
from shoptide.operators.sliding import SlidingWindows, sliding_counts
from shoptide.operators.timeline import Timeline
from shoptide.plans.behavior import is_behavior
from shoptide.session import materialize

CLICK = "CLICK"
DOWNLOAD = "DOWNLOAD"
INSTALL = "INSTALL"
UNINSTALL = "UNINSTALL"

# Placeholder ID sent by all devices that withhold their real ID.
ANONYMOUS_DEVICE_ID = "00000000-0000-0000-0000-000000000000"

# Labels for counts aggregated across all channels and behaviors.
TOTAL_LABELS = {"channel": "app marketing", "behavior": "total"}

# Prevents a channel named "start" from colliding with the Markov state of the same name.
CHANNEL_STATE_PREFIX = "channel:"

CHANNEL_GROUP_KEYS = tuple(TOTAL_LABELS)
MARKETING_WINDOWS = SlidingWindows(size=HOUR, slide=10)


def event_epoch_seconds() -> Column:
    """Convert a marketing event's timestamp to epoch seconds."""
    return floor_div("epoch_ms", 1000)


def is_promotion_event() -> Column:
    """True for promotion events, meaning all events except uninstalls."""
    return ~col("behavior").eqNullSafe(UNINSTALL)


def filter_promotion_events(events: DataFrame) -> DataFrame:
    """Return promotion events with a non-null timestamp, adding ``epoch_s``."""
    return (
        filter_not_null(events, "epoch_ms")
        .filter(is_promotion_event())
        .withColumn("epoch_s", event_epoch_seconds())
    )


def labelled_counts(counts: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Project window counts to the marketing schema, using ``TOTAL_LABELS`` for missing columns."""
    labels = (
        col(name) if name in counts.columns else lit(label).alias(name)
        for name, label in TOTAL_LABELS.items()
    )
    window_start = col("window_end") - windows.size
    return counts.select(
        window_start.alias("window_start"), "window_end", *labels, "cnt"
    )


def count_promotions_by_channel(
    events: DataFrame, windows: SlidingWindows = MARKETING_WINDOWS
) -> DataFrame:
    """Count promotion events per sliding window, channel and behavior."""
    return labelled_counts(
        sliding_counts(filter_promotion_events(events), CHANNEL_GROUP_KEYS, windows),
        windows,
    )


def count_total_promotions(
    events: DataFrame, windows: SlidingWindows = MARKETING_WINDOWS
) -> DataFrame:
    """Count promotion events per sliding window."""
    return labelled_counts(
        sliding_counts(filter_promotion_events(events), [], windows), windows
    )


def marketing_rollup(
    events: DataFrame, windows: SlidingWindows = MARKETING_WINDOWS
) -> DataFrame:
    """Union the ``detail`` and ``total`` counts, adding each row's ``share`` of the window total."""
    totals = count_total_promotions(events, windows)
    details = count_promotions_by_channel(events, windows).join(
        totals.select("window_end", col("cnt").alias("total")), "window_end"
    )
    levels = [
        details.withColumns(
            {"level": lit("detail"), "share": col("cnt") / col("total")}
        ),
        totals.withColumns({"level": lit("total"), "share": lit(1.0)}),
    ]
    return union(levels).select(
        "window_end", "level", *CHANNEL_GROUP_KEYS, "cnt", "share"
    )


def count_deduplicated_promotions(
    promotion_events: DataFrame, window_size: int = HOUR
) -> DataFrame:
    """Count distinct ``seq`` values per window, channel and behavior, in batch or streaming mode."""
    return count_distinct_by_window(
        promotion_events, CHANNEL_GROUP_KEYS, window_size, "seq", "cnt"
    )


def build_channel_funnel(events: DataFrame) -> DataFrame:
    """Count users who go on to download, install and uninstall, grouped by first-click channel."""
    steps = {
        "clicked": is_behavior(CLICK),
        "downloaded": is_behavior(DOWNLOAD),
        "installed": is_behavior(INSTALL),
        "uninstalled": is_behavior(UNINSTALL),
    }
    known_device_events = filter_not_null(events, "epoch_ms").filter(_is_known_device())
    return count_funnel_steps(
        known_device_events, ["user_id"], steps, by=["channel"], time="epoch_ms"
    )


def attribute_installs(events: DataFrame, lookback: int = DAY) -> DataFrame:
    """Attribute each install to the user's last click in the preceding ``lookback`` seconds, if any."""
    deduplicated = _deduplicate_events(
        events.filter(is_behavior(INSTALL) | is_behavior(CLICK))
    )
    installs = deduplicated.filter(is_behavior(INSTALL)).select(
        "seq", "user_id", "epoch_ms"
    )
    clicks = deduplicated.filter(is_behavior(CLICK) & _is_known_device()).select(
        "seq", "user_id", "epoch_ms", "channel"
    )
    status = (
        when(col("match").isNotNull(), "attributed")
        .when(_is_known_device(), "organic")
        .otherwise("unknown_user")
    )
    return as_of_join(
        installs, clicks, ["user_id"], lookback * 1000, "epoch_ms"
    ).select(
        col("seq").alias("install_seq"),
        "user_id",
        col("epoch_ms").alias("install_ms"),
        status.alias("status"),
        col("match.channel").alias("click_channel"),
        (col("epoch_ms") - col("match.epoch_ms")).alias("lag_ms"),
    )


def compute_channel_removal_effects(events: DataFrame) -> DataFrame:
    """Compute the share of installs lost by removing each channel, using full click journeys.

    Journeys are modelled as a Markov chain (Anderl, Becker, von Wangenheim and Schumann, 2016).
    """
    effects = removal_effects(
        _count_journey_transitions(events), start="start", goal="converted"
    )
    channel = substr("state", lit(len(CHANNEL_STATE_PREFIX) + 1)).alias("channel")
    return effects.select(channel, "base_rate", "rate_without", "removal_effect")


def _count_journey_transitions(events: DataFrame) -> DataFrame:
    """Count transitions in each user's clicks up to their first install as ``(source, target, cnt)``."""
    state = when(is_behavior(INSTALL), "converted").when(
        is_behavior(CLICK), concat(lit(CHANNEL_STATE_PREFIX), "channel")
    )
    known_device_events = events.filter(_is_known_device()).select(
        "user_id", "epoch_ms", "seq", state.alias("target")
    )
    journey_events = _deduplicate_events(filter_not_null(known_device_events, "target"))
    conversion_flag = (col("target") == "converted").cast("int")
    transitions = (
        Timeline.of(journey_events, ["user_id"], ["epoch_ms", "seq"])
        .previous("source", col("target"))
        .running_sum("installs", conversion_flag)
        .rows.filter(col("installs") == conversion_flag)
        .filter(col("source").isNotNull() | (conversion_flag == 0))
        .groupBy(coalesce("source", lit("start")).alias("source"), "target")
        .agg(count("*").alias("cnt"))
    )
    # A channel's drop-offs (inbound minus outbound transitions) go to the "lost" state.
    with_drop_offs = stack(
        lit(3),
        *("source", "target", "cnt"),
        *("target", lit("lost"), "cnt"),
        *("source", lit("lost"), -col("cnt")),
    )
    return (
        transitions.select(with_drop_offs.alias("source", "target", "cnt"))
        .groupBy("source", "target")
        .agg(F.sum("cnt").alias("cnt"))
        .filter((col("cnt") > 0) & (col("source") != "converted"))
    )


def _is_known_device() -> Column:
    return col("user_id") != ANONYMOUS_DEVICE_ID


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events with a non-null timestamp. Rows with the same ``seq`` are exact duplicates."""
    return materialize(filter_not_null(events, "epoch_ms").distinct())
