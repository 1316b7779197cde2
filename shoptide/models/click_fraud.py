"""Predicts from a user's first clicks on an ad whether they will exceed the daily click cap."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, log1p, when

from shoptide.models.classifier import fit_binary_classifier
from shoptide.operators.skew import salted_join
from shoptide.plans.ads import CAP_KEYS, DAILY_CAP, number_clicks
from shoptide.session import materialize_with_count

FEATURES = ("slowness", "record")


def predict_over_cap(
    clicks: DataFrame, first_day: date, first_clicks: int = 5, cap: int = DAILY_CAP
) -> DataFrame:
    """Return ``(user_id, ad_id, day, over_cap, probability)`` from ``first_day`` onward.

    Scores each (user, ad, day) with at least ``first_clicks`` clicks. The model is trained on
    earlier days, using the time span of those clicks and the user's cap violations on prior
    training days as features. ``over_cap`` is the ground-truth label, included for evaluation.
    """
    early_click_time = when(col("click_number") <= first_clicks, col("epoch_s"))
    click_stats_df, n_groups = materialize_with_count(
        number_clicks(clicks)
        .groupBy(*CAP_KEYS)
        .agg(
            count("*").alias("clicks"),
            log1p(F.max(early_click_time) - F.min(early_click_time)).alias("slowness"),
        )
        .filter(col("clicks") >= first_clicks)
        .withColumn("over_cap", col("clicks") > cap)
    )
    is_training_day = col("day") < lit(first_day)
    cumulative_window = Window.partitionBy("user_id").orderBy("day")
    prior_violations = F.sum("offences").over(cumulative_window) - col("offences")
    violation_history_df = (
        click_stats_df.groupBy("user_id", "day")
        .agg(count_if(is_training_day & col("over_cap")).alias("offences"))
        .select("user_id", "day", log1p(prior_violations).alias("record"))
    )
    features_df = salted_join(
        click_stats_df, violation_history_df, ["user_id", "day"], lookup_rows=n_groups
    )
    probability = fit_binary_classifier(
        features_df.filter(is_training_day), FEATURES, "over_cap"
    )
    return features_df.filter(~is_training_day).select(
        *CAP_KEYS, "over_cap", probability.alias("probability")
    )
