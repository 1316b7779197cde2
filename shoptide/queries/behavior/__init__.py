"""Queries on user journeys: event sequences, funnels and sessions."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs.traffic import user_visits
from shoptide.plans import behavior
from shoptide.queries.support import run_job
from shoptide.sources.feeds import BEHAVIOR
from shoptide.sources.readers import read_stored_events


def view_then_buy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impulse purchases: views where the user's next event is a purchase within a minute."""
    return behavior.impulse_purchases(read_stored_events(spark, data_dir, BEHAVIOR))


def cart_followed_by_buy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each add-to-cart event as purchased within an hour or abandoned."""
    return behavior.cart_outcomes(read_stored_events(spark, data_dir, BEHAVIOR))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view-to-cart-to-purchase funnel of viewed items per category."""
    return behavior.purchase_funnel(read_stored_events(spark, data_dir, BEHAVIOR))


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's event stream with a 30-minute inactivity gap."""
    return run_job(user_visits, spark, data_dir, BEHAVIOR.table).read("visits")
