"""Test that every query expressible in SQL matches its DuckDB reference result."""

import pytest

from shoptide.queries.catalog import QUERIES
from shoptide.queries.support import has_sql, sql
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]

# One query per operator type; the edge-case feeds cover every query.
STORED_FEED_QUERIES = [
    "ingest_access_log",
    "hot_items_job",
    "hot_urls_lateness_replay",
    "marketing_rollup",
    "ad_purchase_attribution",
    "account_takeover_alerts",
    "login_spray_addresses",
    "order_settlement",
    "items_bought_together",
]

# Queries that inspect their input during planning, or that must create their tables.
EMPTY_FEED_QUERIES = [
    "feed_validation_gate",
    "ingest_receipts",
    "traffic_rollup",
    "hot_urls_lateness_replay",
    "bitmap_visitors_job",
    "login_fail_pairs_job",
    "order_notices_job",
    "traffic_board_job",
    "approx_returning_visitors",
    "item_daily_counts_merge",
    "item_pagerank",
    "login_fail_rings",
    "blacklist_proximity",
    "channel_removal_effect",
    "item_recommendations",
    "purchase_propensity",
    "category_traffic_forecast",
    "click_fraud_early_warning",
    "user_segments",
]


def test_upserted_url_ranking_converges_to_final_ranking(spark, awkward_dir, few_tasks):
    rankings = QUERIES["hot_urls_live_upsert"](spark, awkward_dir)
    assert (
        assert_matches_sql(rankings.drop("revision"), awkward_dir, sql("hot_urls_job"))
        > 0
    )


def test_replay_within_one_processing_day_shares_one_click_cap(
    spark, awkward_dir, few_tasks
):
    clicks = QUERIES["ad_cap_wall_clock_reset"](spark, awkward_dir)
    expected_sql = """SELECT seq,
                       row_number() OVER (PARTITION BY user_id, ad_id ORDER BY seq) click_number,
                       if(click_number <= 100, 'passed', 'dropped') AS status
                FROM ad_clicks WHERE user_id + ad_id + epoch_s IS NOT NULL"""
    assert assert_matches_sql(
        clicks.select("seq", "click_number", "status"), awkward_dir, expected_sql
    )
