"""Tests that crawler detection is exact and efficient. All IPs and requests are synthetic."""

import pytest
from pyspark.sql import functions as F

from shoptide.operators.skew import BROADCAST_SETTING
from shoptide.plans.urls import detect_crawler_ips
from shoptide.session import session_settings
from tests.support import create_df, collect_sorted

SCHEMA = "ip string, epoch_s bigint, url string"


def test_low_rate_ips_are_pruned_before_computing_rates_and_totals(spark):
    high_rate_rows = [("fast", 0, "/")] * 61
    low_rate_rows = [("slow", epoch_s, f"/{epoch_s}") for epoch_s in range(0, 600, 2)]
    crawlers_df = detect_crawler_ips(
        create_df(spark, SCHEMA, high_rate_rows + low_rate_rows)
    )
    assert collect_sorted(crawlers_df) == [("fast", 61, 0, 61, 1)]
    assert collect_sorted(
        spark.read.parquet(*crawlers_df.inputFiles()).select("ip").distinct()
    ) == [("fast",)]


@pytest.mark.parametrize("limit, period", [(60, 60), (5, 7), (1, 2), (0, 2)])
def test_detects_bursts_across_window_boundaries(spark, limit, period):
    def build_burst(ip: str, n_before: int, n_after: int, gap_s: int) -> list[tuple]:
        return [(ip, -1, "/")] * n_before + [(ip, gap_s - 1, "/")] * n_after

    burst_size, rows, expected = limit + 1, [], []
    for n_before in range(burst_size):
        rows += build_burst(
            f"over-{n_before}", n_before, burst_size - n_before, period - 1
        )
        rows += build_burst(
            f"at-limit-{n_before}", n_before, limit - n_before, period - 1
        )
        if n_before:
            rows += build_burst(
                f"spread-{n_before}", n_before, burst_size - n_before, period
            )
        expected.append((f"over-{n_before}", burst_size, period - 2, burst_size, 1))
    assert collect_sorted(
        detect_crawler_ips(create_df(spark, SCHEMA, rows), limit, period)
    ) == sorted(expected)


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_totals_include_non_burst_duplicate_and_incomplete_requests(
    spark, as_if_huge, broadcast_rows
):
    burst_rows = [
        (ip, epoch_s, "/") for ip in ("fast", "", None) for epoch_s in (100, 900)
    ] * 61
    non_burst_rows = [
        ("fast", 5000, "/quiet"),
        ("fast", None, "/timeless"),
        ("fast", 7000, None),
    ]
    null_timestamp_rows = [("timeless", None, "/")] * 61
    with session_settings(spark, {BROADCAST_SETTING: broadcast_rows}):
        crawlers_df = detect_crawler_ips(
            create_df(spark, SCHEMA, burst_rows + non_burst_rows + null_timestamp_rows)
        )
    assert collect_sorted(crawlers_df) == [("fast", 61, 100, 125, 3)]


def test_hash_collisions_do_not_merge_ips(spark):
    crawler_ip = "2001:db8::46:9"
    normal_ip = "2001:db8::13b:92"
    requests_df = create_df(
        spark, SCHEMA, [(crawler_ip, 0, "/")] * 61 + [(normal_ip, 0, "/other")]
    )
    assert requests_df.select(F.hash("ip")).distinct().count() == 1
    assert collect_sorted(detect_crawler_ips(requests_df)) == [
        (crawler_ip, 61, 0, 61, 1)
    ]


@pytest.mark.parametrize("rows", [[], [("slow", 0, "/")]])
def test_returns_empty_result_without_candidate_ips(spark, rows):
    crawlers_df = detect_crawler_ips(create_df(spark, SCHEMA, rows))
    assert crawlers_df.columns == ["ip", "peak_requests", "peak_s", "requests", "urls"]
    assert collect_sorted(crawlers_df) == []
