"""Predicts each user's probability of making a purchase within the next day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, log1p, sequence, some, when

from shoptide.functions.time import DAY, HOUR, floor_div
from shoptide.models.classifier import fit_binary_classifier
from shoptide.operators.rows import filter_not_null
from shoptide.plans.behavior import BEHAVIOR_COUNT_COLUMNS, behavior_counts
from shoptide.session import materialize

FEATURES = (*BEHAVIOR_COUNT_COLUMNS.values(), "active_days", "idle_hours")

# Per-day exponential decay factor applied to past activity.
DAILY_DECAY = 0.8


def purchase_propensity(
    events: DataFrame, cutoff: int, training_days: int = 5
) -> DataFrame:
    """Return ``(user_id, bought, probability)`` for the day starting at ``cutoff``.

    Scores every user seen before the cutoff. The model is trained on daily snapshots from the
    preceding ``training_days``. ``bought`` is the ground-truth label, included for evaluation.
    """
    snapshots_df = materialize(_build_feature_snapshots(events, cutoff, training_days))
    probability = fit_binary_classifier(
        snapshots_df.filter(col("asked") < 0), FEATURES, "bought"
    )
    return snapshots_df.filter(col("asked") == 0).select(
        "user_id", "bought", probability.alias("probability")
    )


def _build_feature_snapshots(
    events: DataFrame, cutoff: int, training_days: int
) -> DataFrame:
    """Build point-in-time features and a purchase label for each user and snapshot day.

    ``asked`` is the snapshot day, as an offset in days from the cutoff.
    """
    daily_activity_df = (
        filter_not_null(events, "user_id")
        .filter(col("epoch_s") < cutoff + DAY)
        .groupBy("user_id", floor_div(col("epoch_s") - cutoff, DAY).alias("day"))
        .agg(
            *behavior_counts(),
            F.max("epoch_s").alias("last_s"),
            lit(1).alias("active_days"),
        )
    )
    age_days = col("asked") - col("day")

    def build_decayed_feature(name: str) -> Column:
        weighted = when(age_days > 0, col(name) * F.pow(lit(DAILY_DECAY), age_days - 1))
        return log1p(F.sum(weighted)).alias(name)

    idle_seconds = F.min(
        when(age_days > 0, cutoff + col("asked").cast("long") * DAY - col("last_s"))
    )
    return (
        daily_activity_df.withColumn(
            "asked", explode(sequence(lit(-training_days), lit(0)))
        )
        .groupBy("user_id", "asked")
        .agg(
            *map(build_decayed_feature, FEATURES[:-1]),
            log1p(idle_seconds / HOUR).alias("idle_hours"),
            some((age_days == 0) & (col("buys") > 0)).alias("bought"),
        )
        .filter(col("idle_hours").isNotNull())
    )
