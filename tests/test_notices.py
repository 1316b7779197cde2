"""Test arrival-order jobs against a sequential reference implementation. All data is synthetic."""

import math
from collections import Counter
from typing import NamedTuple

import pytest

from shoptide.jobs import orders, traffic
from shoptide.plans.payments import NOTICE_STATUSES
from shoptide.queries.orders import order_notices_job
from shoptide.queries.payments import tx_notices_job
from shoptide.queries.support import sql
from shoptide.streaming.job import Run
from tests.awkward_feeds import MIDNIGHT as T
from tests.awkward_feeds import write_edge_case_feeds
from tests.support import (
    LandingZone,
    connect_duckdb,
    delete_last_commits,
    collect_sorted,
)

pytestmark = pytest.mark.usefixtures("few_tasks")

LIVE_RUN_CONFIG = Run(live=True, pause=True)


class Line(NamedTuple):
    seq: int | None = None
    side: int = 0
    half: int | None = None
    key: object = None
    second: int | None = None
    patience: int = 0
    detail: object = None


def reference_pair_on_arrival(lines: list[Line], num_streams: int):
    """Yield ``(left line, right line, pending line, outcome, triggering seq)`` for each notice."""
    pending_by_key = {}
    max_event_times = [-math.inf] * num_streams

    def make_notice(
        pending: Line, counterpart: Line, outcome: str, seq: int | None
    ) -> tuple:
        pair = (counterpart, pending) if pending.half else (pending, counterpart)
        return *pair, pending, outcome, seq

    for line in sorted(lines):
        max_event_times[line.side] = max(max_event_times[line.side], line.second)
        if line.half is not None:
            key = object() if line.key is None else line.key
            pending = pending_by_key.pop(key, None)
            if pending and pending.half != line.half:
                yield make_notice(pending, line, "paired", line.seq)
            else:
                pending_by_key[key] = line
                if pending:
                    yield make_notice(pending, Line(), "replaced", line.seq)
        for key in [
            key
            for key, entry in pending_by_key.items()
            if entry.second + entry.patience < min(max_event_times)
        ]:
            yield make_notice(pending_by_key.pop(key), Line(), "expired", line.seq)
    yield from (
        make_notice(pending, Line(), "expired", None)
        for pending in pending_by_key.values()
    )


def expected_order_notices(data_dir: str) -> Counter:
    lines_sql = f"""SELECT seq, 0, list_position(['create', 'pay'], event_type) - 1, order_id, epoch_s,
                        if(event_type = 'create', 900, 0)
                 FROM ({sql("ingest_orders")}) WHERE status = 'ok'"""
    lines = [Line(*row) for row in connect_duckdb(data_dir).sql(lines_sql).fetchall()]
    expected = Counter()
    for create, pay, pending, outcome, seq in reference_pair_on_arrival(lines, 1):
        if outcome == "paired":
            is_late = pending is create and pay.second >= create.second + 900
            outcome = "paid_late" if is_late else "paid"
        elif outcome == "expired":
            outcome = "timeout" if pending is create else "pay_without_create"
        expected[
            create.seq, pay.seq, pending.key, outcome, create.second, pay.second, seq
        ] += 1
    return expected


def expected_transaction_notices(data_dir: str) -> Counter:
    lines_sql = f"""SELECT seq, 0, 0, tx_id, epoch_s, 5, order_id::VARCHAR
                 FROM ({sql("ingest_orders")}) WHERE tx_id IS NOT NULL
                 UNION ALL SELECT seq, 1, 1, tx_id, epoch_s, 5, pay_channel
                 FROM ({sql("ingest_receipts")}) WHERE status = 'ok'"""
    lines = [Line(*row) for row in connect_duckdb(data_dir).sql(lines_sql).fetchall()]
    expected = Counter()
    for pay, receipt, pending, outcome, seq in reference_pair_on_arrival(lines, 2):
        unmatched_status = "unmatched_pay" if pending is pay else "unmatched_receipt"
        status = {"paired": "matched", "expired": unmatched_status}.get(
            outcome, outcome
        )
        details = (
            pay.detail and int(pay.detail),
            pay.second,
            receipt.detail,
            receipt.second,
        )
        expected[pay.seq, receipt.seq, status, pending.key, *details, seq] += 1
    return expected


@pytest.fixture(scope="module")
def jumbled_dir(tmp_path_factory) -> str:
    return write_edge_case_feeds(tmp_path_factory.mktemp("jumbled"), seed=2, disorder=9)


def test_payment_notice_is_emitted_immediately_and_late_events_are_processed(
    spark, tmp_path, output
):
    lines = LandingZone(tmp_path / "lines")

    def run_and_collect_notices() -> list:
        outputs = orders.order_notices(spark, lines.path, output, run=LIVE_RUN_CONFIG)
        return collect_sorted(
            outputs.read("paid", "exceptions"), "order_id", "status", "decided_seq"
        )

    lines.add(
        *[(order, "create", "", T) for order in (1, 2, 3)], (1, "pay", "a", T + 5)
    )
    assert run_and_collect_notices() == [(1, "paid", 4)]
    delete_last_commits(output)
    lines.add(
        (2, "pay", "b", T + 900), (9, "refund", "", T + 901), (4, "pay", "c", T - 9000)
    )
    assert run_and_collect_notices()[1:] == [
        (2, "paid_late", 5),
        (3, "timeout", 6),
        (4, "pay_without_create", 7),
    ]


def test_traffic_board_closes_windows_on_any_event_type_and_reports_late_views(
    spark, tmp_path, output
):
    lines = LandingZone(tmp_path / "lines")

    def run_job():
        return traffic.traffic_board(
            spark, lines.path, output, size=20, slide=10, top=1, run=LIVE_RUN_CONFIG
        )

    lines.add((1, 7, 1, "pv", T), (1, 7, 1, "pv", T + 9), (2, 8, 1, "cart", T + 10))
    assert collect_sorted(run_job().read("board")) == [(T + 10, 1, 7, 2, 2, 1, 3)]
    lines.add((2, 8, 1, "pv", T + 1), (2, 8, 1, "buy", T + 99))
    outputs = run_job()
    assert collect_sorted(outputs.read("board")) == [
        (T + 10, 1, 7, 2, 2, 1, 3),
        (T + 20, 1, 7, 2, 3, 2, 5),
    ]
    assert collect_sorted(outputs.read("late"), "seq", "missed_windows") == [(4, 1)]
