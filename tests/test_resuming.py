"""Tests that streaming jobs match single-batch results across watermark advances and crashes."""

from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest

from shoptide.jobs import ads, logins, marketing, orders, payments, rankings, traffic
from shoptide.plans.payments import STATUSES
from shoptide.queries.support import sql
from shoptide.streaming.clock import UNBOUNDED_DELAY
from shoptide.streaming.job import Run
from tests.awkward_feeds import write_edge_case_feeds

MAX_OUT_OF_ORDER_SECONDS = 3
NUM_LOADS = 3


class ResumeCase(NamedTuple):
    job: Callable
    feeds: Sequence[str]
    tables: Sequence[str]


BEHAVIOR = ["behavior_lines"]
LOGINS = ["login_lines"]
ORDERS = ["order_lines"]
MARKETING = ["marketing_events"]
BOTH_SIDES = ["order_lines", "receipt_lines"]

# Keyed by the name of the reference SQL query that defines the expected result.
RESUME_CASES = {
    "hot_items_job": ResumeCase(rankings.hot_items, BEHAVIOR, ["rankings"]),
    "hot_urls_job": ResumeCase(rankings.hot_urls, ["access_lines"], ["rankings"]),
    "hot_urls_backfill": ResumeCase(
        rankings.serve_hot_urls, ["access_lines"], ["rankings"]
    ),
    "traffic_board_job": ResumeCase(traffic.traffic_board, BEHAVIOR, ["board"]),
    "page_views_job": ResumeCase(traffic.page_views, BEHAVIOR, ["page_views"]),
    "running_visitors_job": ResumeCase(
        partial(traffic.bitmap_visitors, every_view=True), BEHAVIOR, ["running"]
    ),
    "stream_user_sessions": ResumeCase(
        traffic.user_visits, ["behavior_events"], ["visits"]
    ),
    "marketing_by_channel_job": ResumeCase(
        marketing.marketing_by_channel, MARKETING, ["counts"]
    ),
    "stream_marketing_dedup": ResumeCase(
        marketing.marketing_without_redeliveries, MARKETING, ["counts"]
    ),
    "ad_province_job": ResumeCase(
        ads.ad_clicks_by_province, ["ad_click_lines"], ["counts"]
    ),
    "stream_blacklist_upsert": ResumeCase(
        ads.track_offenders, ["ad_clicks"], ["offenders"]
    ),
    "login_fail_pairs_job": ResumeCase(logins.login_fail_pairs, LOGINS, ["alerts"]),
    "login_fail_pattern_job": ResumeCase(logins.login_fail_pattern, LOGINS, ["alerts"]),
    "stream_login_fail_bursts": ResumeCase(
        logins.login_fail_bursts, LOGINS, ["alerts"]
    ),
    "order_timeout_job": ResumeCase(orders.order_timeouts, ORDERS, ["paid", "timeout"]),
    "order_pay_status_job": ResumeCase(
        partial(orders.order_pay_status, grace=UNBOUNDED_DELAY),
        ORDERS,
        ["paid", "exceptions"],
    ),
    "tx_interval_join_job": ResumeCase(payments.pair_receipts, BOTH_SIDES, ["pairs"]),
    "tx_reconcile_job": ResumeCase(
        partial(payments.reconcile, grace=UNBOUNDED_DELAY), BOTH_SIDES, STATUSES
    ),
}


@pytest.fixture(scope="module")
def timely_dir(tmp_path_factory) -> str:
    return write_edge_case_feeds(
        tmp_path_factory.mktemp("timely"), seed=1, disorder=MAX_OUT_OF_ORDER_SECONDS
    )


def write_load(data_dir: str, feed: str, load_index: int, target_dir: Path) -> str:
    table = pq.read_table(f"{data_dir}/{feed}.parquet").sort_by("seq")
    start, stop = (
        len(table) * index // NUM_LOADS for index in (load_index, load_index + 1)
    )
    (target_dir / feed).mkdir(exist_ok=True)
    pq.write_table(table[start:stop], target_dir / feed / f"{load_index}.parquet")
    return str(target_dir / feed)


def test_run_with_new_checkpoint_rejects_existing_output(
    spark, tiny_dir, few_tasks, tmp_path, output
):
    source = f"{tiny_dir}/behavior_lines.parquet"
    traffic.page_views(spark, source, output)
    with pytest.raises(FileExistsError):
        traffic.page_views(
            spark, source, output, run=Run(checkpoint=str(tmp_path / "fresh"))
        )
