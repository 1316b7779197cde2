"""Nightly batch job that builds the daily report from all raw feeds."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from shoptide.jobs.feeds import ingest
from shoptide.plans import ads, report
from shoptide.plans.orders import PAID
from shoptide.plans.payments import MATCHED
from shoptide.session import cached, temporary_tables
from shoptide.sources.feeds import AD_CLICKS, TEXT_FEEDS
from shoptide.sources.outputs import Outputs
from shoptide.sources.readers import Source


def daily_report(
    spark: SparkSession,
    behavior: Source,
    requests: Source,
    ad_clicks: Source,
    logins: Source,
    orders: Source,
    receipts: Source,
    output: str,
    cap: int = ads.DAILY_CAP,
) -> Outputs:
    """Aggregate the six raw feeds into the ``report`` table, with one row of counts per UTC day.

    Detail records are written to ``blacklist``, ``login_alerts``, ``problem_orders`` and
    ``unmatched_transactions``. Each feed is parsed once, into ``events`` and ``rejects`` in a
    folder named after the feed. Every table is replaced atomically and the report is written last,
    so the job is safe to rerun at any time.
    """
    outputs = Outputs(spark, output)
    sources = (behavior, requests, ad_clicks, logins, orders, receipts)
    feeds = {
        feed.table: ingest(spark, source, outputs.folder / name, name).read("events")
        for source, (name, feed) in zip(sources, TEXT_FEEDS.items(), strict=True)
    }
    with (
        temporary_tables(),
        cached(report.get_daily_order_outcomes(feeds)) as outcomes,
        cached(report.get_daily_reconciliations(feeds)) as reconciliations,
    ):
        outputs.table("blacklist").replace(
            ads.build_blacklist(feeds[AD_CLICKS.table], cap)
        )
        outputs.table("login_alerts").replace(report.login_alerts(feeds))
        outputs.table("problem_orders").replace(outcomes.filter(col("status") != PAID))
        outputs.table("unmatched_transactions").replace(
            reconciliations.filter(col("status") != MATCHED)
        )
        alerts = outputs.read("login_alerts")
        outputs.table("report").replace(
            report.build_daily_report(feeds, alerts, outcomes, reconciliations, cap)
        )
    return outputs
