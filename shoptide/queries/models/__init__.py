"""Queries that train a model on the stored feeds and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.time import midnight
from shoptide.models import click_fraud, forecast, propensity, recommendations, segments
from shoptide.sources.feeds import AD_CLICKS, BEHAVIOR
from shoptide.sources.readers import read_stored_events

# Default start dates of the holdout periods, which are excluded from training.
SHOP_HOLDOUT_DATE = date(2024, 3, 11)
CLICK_HOLDOUT_DATE = date(2024, 3, 10)


def item_recommendations(
    spark: SparkSession, data_dir: str, holdout: date = SHOP_HOLDOUT_DATE
) -> DataFrame:
    """Recommend ten new items per user, training on behavior before the ``holdout`` date."""
    return recommendations.recommend(
        read_stored_events(spark, data_dir, BEHAVIOR), midnight(holdout)
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, holdout: date = SHOP_HOLDOUT_DATE
) -> DataFrame:
    """Return each user's purchase probability and actual label for the ``holdout`` date."""
    events = read_stored_events(spark, data_dir, BEHAVIOR)
    return propensity.purchase_propensity(events, midnight(holdout))


def category_traffic_forecast(
    spark: SparkSession, data_dir: str, holdout: date = SHOP_HOLDOUT_DATE
) -> DataFrame:
    """Return forecast and actual hourly views per category for the ``holdout`` date."""
    return forecast.hourly_forecast(
        read_stored_events(spark, data_dir, BEHAVIOR), midnight(holdout)
    )


def click_fraud_early_warning(
    spark: SparkSession, data_dir: str, holdout: date = CLICK_HOLDOUT_DATE
) -> DataFrame:
    """Predict a user's cap violation probability after five clicks, from ``holdout`` onward."""
    return click_fraud.predict_over_cap(
        read_stored_events(spark, data_dir, AD_CLICKS), holdout
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users into five segments by view, cart, favorite and purchase activity."""
    return segments.user_segments(read_stored_events(spark, data_dir, BEHAVIOR))
