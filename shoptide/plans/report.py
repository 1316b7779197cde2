"""The daily report across all feeds, and the detail records it aggregates.

Each function takes the feeds' typed events keyed by table name. Records are matched over the full
input, so a match may span midnight; ``day`` is the UTC date the record is reported under.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    when,
)

from shoptide.functions.time import calendar_day
from shoptide.operators.rows import union
from shoptide.plans import ads, logins, orders, payments
from shoptide.plans.behavior import VIEW, is_behavior
from shoptide.sources.feeds import (
    AD_CLICKS,
    BEHAVIOR,
    LOGINS,
    ORDERS,
    RECEIPTS,
    REQUESTS,
)


def login_alerts(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return alerts for two failed logins in quick succession, dated by the second failure."""
    alerts = logins.pair_alerts(
        logins.find_failure_pairs_by_event_time(feeds[LOGINS.table])
    )
    return _with_day(alerts, "last_fail_s")


def get_daily_order_outcomes(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each order's outcome, dated by creation time with payment time as the fallback."""
    order_times = orders.aggregate_order_times(
        orders.filter_valid_order_events(feeds[ORDERS.table])
    )
    return _with_day(orders.with_pay_status(order_times), "create_s", "pay_s")


def get_daily_reconciliations(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return reconciliation results, dated by payment time with receipt time as the fallback."""
    reconciliations = payments.reconcile(
        payments.filter_valid_transactions(feeds[ORDERS.table]), feeds[RECEIPTS.table]
    )
    return _with_day(reconciliations, "pay_s", "receipt_s")


def build_daily_report(
    feeds: Mapping[str, DataFrame],
    alerts: DataFrame,
    order_outcomes: DataFrame,
    reconciliations: DataFrame,
    cap: int = ads.DAILY_CAP,
) -> DataFrame:
    """Build one row of exact counts for each day with an event in any feed."""
    click_counts = (
        ads.filter_valid_clicks(feeds[AD_CLICKS.table]).groupBy(*ads.CAP_KEYS).count()
    )
    passed_count = least(col("count"), lit(cap))
    is_paid = col("status") == orders.PAID
    is_matched = col("status") == payments.MATCHED
    other_event_times = union(
        feeds[feed.table].select("epoch_s") for feed in (LOGINS, ORDERS, RECEIPTS)
    )
    daily_metrics = union(
        [
            _aggregate_by_day(
                _with_day(feeds[BEHAVIOR.table], "epoch_s"),
                pv=count_if(is_behavior(VIEW)),
                uv=count_distinct(when(is_behavior(VIEW), col("user_id"))),
            ),
            _aggregate_by_day(
                _with_day(feeds[REQUESTS.table], "epoch_s"), requests=count("*")
            ),
            _aggregate_by_day(
                click_counts,
                passed_clicks=F.sum(passed_count),
                dropped_clicks=F.sum(col("count") - passed_count),
            ),
            _aggregate_by_day(alerts, login_alerts=count("*")),
            _aggregate_by_day(
                order_outcomes,
                paid_orders=count_if(is_paid),
                problem_orders=count_if(~is_paid),
            ),
            _aggregate_by_day(
                reconciliations,
                matched_txs=count_if(is_matched),
                unmatched_txs=count_if(~is_matched),
            ),
            _with_day(other_event_times, "epoch_s").select("day").distinct(),
        ]
    )
    totals = {name: coalesce(F.sum(name), lit(0)) for name in daily_metrics.columns[1:]}
    return _aggregate_by_day(daily_metrics, **totals)


def _with_day(df: DataFrame, *time_cols: str) -> DataFrame:
    return df.withColumn("day", calendar_day(coalesce(*time_cols)))


def _aggregate_by_day(df: DataFrame, **aggregations: Column) -> DataFrame:
    return df.groupBy("day").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
