"""Test that physical plans scale to large inputs."""

import re

import pytest

from shoptide.queries.catalog import QUERIES

EXPECTED_SHUFFLES = {
    "view_then_buy_pairs": 1,
    "cart_followed_by_buy": 1,
    "login_fail_bursts": 1,
    "ad_blacklist": 1,
    "order_timeout_backfill": 1,
    "ad_purchase_attribution": 1,
    "ad_province_backfill": 3,
}

QUERIES_WITH_JOINS = [
    "hot_urls_lateness_replay",
    "approx_audience_overlap",
    "tx_interval_join_backfill",
    "ad_blacklist",
]
FORBIDDEN_PLAN_NODES = (
    "CartesianProduct",
    "NestedLoopJoin",
    "Python",
    "SinglePartition",
)


def get_query_plan(spark, name: str, data_dir: str, capsys) -> str:
    QUERIES[name](spark, data_dir).explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_ordered_queries_use_minimal_shuffles(spark, tiny_dir, capsys, name):
    plan = get_query_plan(spark, name, tiny_dir, capsys)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        == EXPECTED_SHUFFLES[name]
    )


@pytest.mark.parametrize("name", QUERIES_WITH_JOINS)
def test_plan_has_no_cross_join_python_udf_or_single_partition(
    spark, tiny_dir, as_if_huge, capsys, name
):
    plan = get_query_plan(spark, name, tiny_dir, capsys)
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


def test_purchase_funnel_uses_no_window_functions(spark, tiny_dir, capsys):
    assert "Window" not in get_query_plan(spark, "purchase_funnel", tiny_dir, capsys)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = get_query_plan(spark, "rising_items", tiny_dir, capsys)
    assert "EqualTo(behavior,pv)" in plan and "IsNotNull(item_id)" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>" in plan
