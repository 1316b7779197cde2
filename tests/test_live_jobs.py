"""Tests for when live jobs emit results and how they handle late and malformed input.

All events, IP addresses and malformed lines are synthetic.
"""

import threading
import time
from datetime import UTC, date, datetime

import pytest

from shoptide.jobs import ads, logins, marketing, orders, payments, rankings, traffic
from shoptide.sources.feeds import AD_CLICKS, BEHAVIOR, LINE_SCHEMA, MARKETING, ORDERS
from shoptide.sources.outputs import Outputs
from shoptide.sources.tables import Table
from shoptide.streaming.job import Run
from tests.awkward_feeds import MIDNIGHT as T
from tests.support import (
    LandingZone,
    to_csv_line,
    delete_last_commits,
    collect_sorted,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("few_tasks")

LIVE_RUN_CONFIG = Run(live=True, pause=True)
IP = "192.0.2.1"


@pytest.fixture
def lines(tmp_path) -> LandingZone:
    return LandingZone(tmp_path / "lines")


def view(user_id: int, epoch_s: int, item_id: int = 1) -> tuple:
    return user_id, item_id, 1, "pv", epoch_s


def make_request_line(epoch_s: int, url: str) -> str:
    return f"{IP} - - {datetime.fromtimestamp(epoch_s, UTC):%d/%m/%Y:%H:%M:%S} +0000 GET {url}"


def test_running_job_closes_windows_and_quarantines_malformed_and_future_lines(
    spark, lines, output
):
    lines.add(view(1, T), "1,2")
    pending_batches = [[view(2, T + 3599), view(3, 9_000_000_000), view(1, T + 3601)]]
    config = Run(live=True, trigger_seconds=1, most_drift=3600)
    job_thread = threading.Thread(
        target=lambda: traffic.page_views(spark, lines.path, output, run=config)
    )
    job_thread.start()
    outputs = Outputs(spark, output)
    deadline = time.monotonic() + 90
    try:
        while job_thread.is_alive() and time.monotonic() < deadline:
            started = len(spark.streams.active) == 3
            if started and pending_batches:
                lines.add(*pending_batches.pop())
            if started and outputs.read("page_views", "quarantine").count() == 3:
                break
            time.sleep(0.3)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert collect_sorted(outputs.read("page_views")) == [(T + 3600, 2)]
    reasons = collect_sorted(outputs.read("quarantine"), "seq", "reason")
    assert reasons == [(2, "too_few_fields"), (4, "future_time")]


def test_hot_urls_emits_ranking_once_after_seventy_second_delay(spark, lines, output):
    def run_job():
        return rankings.hot_urls(
            spark, lines.path, output, size=10, slide=10, run=LIVE_RUN_CONFIG
        )

    lines.add(make_request_line(T, "/a"), make_request_line(T + 79, "/clock"))
    assert collect_sorted(run_job().read("rankings")) == []
    lines.add(
        make_request_line(T + 1, "/b"),
        make_request_line(T + 2, "/b"),
        make_request_line(T + 81, "/clock"),
    )
    run_job()
    lines.add(make_request_line(T + 3, "/too-late"))
    outputs = run_job()
    assert collect_sorted(outputs.read("rankings")) == [
        (T + 10, 1, "/b", 2),
        (T + 10, 2, "/a", 1),
    ]
    assert collect_sorted(outputs.read("late"), "url") == [("/too-late",)]
    report = [row.value for row in outputs.read("reports").collect()]
    assert report == [
        "2024-03-11 00:00:10.0",
        "1. url=/b requests=2",
        "2. url=/a requests=1",
        "",
    ]


def test_serving_table_includes_open_windows_and_upserts_only_changed_ones(
    spark, lines, output
):
    def run_and_collect_rankings():
        outputs = rankings.serve_hot_urls(
            spark, lines.path, output, size=10, slide=10, top=1, run=LIVE_RUN_CONFIG
        )
        return collect_sorted(
            outputs.read("rankings"), "window_end", "url", "cnt", "revision"
        )

    lines.add(
        make_request_line(T, "/a"),
        make_request_line(T, "/b"),
        make_request_line(T + 30, "/c"),
    )
    assert run_and_collect_rankings() == [(T + 10, "/a", 1, 0), (T + 40, "/c", 1, 0)]
    lines.add(make_request_line(T + 1, "/b"))
    assert run_and_collect_rankings() == [(T + 10, "/b", 2, 1), (T + 40, "/c", 1, 0)]


def test_bitmap_visitor_count_is_readable_while_window_is_open(spark, lines, output):
    def run_and_collect_visitors():
        outputs = traffic.bitmap_visitors(
            spark, lines.path, output, bits=4, run=LIVE_RUN_CONFIG
        )
        return collect_sorted(outputs.read("visitors"))

    lines.add(view(1, T), view(5, T), view(1, T + 7200))
    assert run_and_collect_visitors() == [(T + 3600, 1), (T + 10800, 1)]
    lines.add(view(2, T + 1), view(1, T + 2))
    assert run_and_collect_visitors() == [(T + 3600, 2), (T + 10800, 1)]


def test_login_burst_spans_restarts_and_closes_on_watermark_alone(spark, lines, output):
    def run_and_collect_alerts():
        return collect_sorted(
            logins.login_fail_bursts(
                spark, lines.path, output, run=LIVE_RUN_CONFIG
            ).read("alerts")
        )

    lines.add((1, IP, "fail", T + 1), (1, IP, "fail", T), (2, IP, "success", T + 7))
    assert run_and_collect_alerts() == []
    lines.add(
        (1, IP, "fail", T + 2),
        *[(3, IP, "fail", T + 8)] * 2,
        (2, IP, "success", T + 50_000),
    )
    assert run_and_collect_alerts() == [(2, 1, T, T + 2, 3), (5, 3, T + 8, T + 8, 2)]


def test_any_event_type_triggers_order_timeout_and_late_payment_is_retained(
    spark, lines, output
):
    def run_job():
        return orders.order_timeouts(spark, lines.path, output, run=LIVE_RUN_CONFIG)

    lines.add((1, "create", "", T), (2, "modify", "", T + 10))
    assert collect_sorted(run_job().read("timeout")) == []
    delete_last_commits(output)
    lines.add((1, "pay", "a", T + 8), (2, "modify", "", T + 50_000))
    outputs = run_job()
    assert collect_sorted(outputs.read("timeout"), "order_id") == [(1,)]
    assert collect_sorted(outputs.read("late"), "seq", "event_type") == [(3, "pay")]


def test_any_event_type_closes_all_twelve_sliding_windows(spark, lines, output):
    for line in view(1, T), (1, 1, 1, "cart", T + 50_000):
        lines.add(line)
        outputs = rankings.hot_items(spark, lines.path, output, run=LIVE_RUN_CONFIG)
    assert collect_sorted(outputs.read("rankings"), "window_end") == [
        (T + 300 * n,) for n in range(1, 13)
    ]


def test_every_view_is_counted_or_marked_late_with_far_future_timestamps(
    spark, lines, output
):
    hour_start = 9_000_000_000
    lines.add(view(1, hour_start), view(1, hour_start + 3600))
    traffic.page_views(spark, lines.path, output, run=LIVE_RUN_CONFIG)
    lines.add(
        view(1, hour_start + 1),
        view(1, hour_start + 3601),
        view(1, hour_start + 2),
        view(1, hour_start + 3600),
    )
    outputs = traffic.page_views(
        spark, lines.path, output, run=Run(wait=0, batch_rows=2)
    )
    assert collect_sorted(outputs.read("page_views")) == [
        (hour_start + 3600, 2),
        (hour_start + 7200, 3),
    ]
    assert collect_sorted(outputs.read("late", "quarantine"), "seq") == [(5,)]


def test_reconciliation_emits_no_duplicates_after_crash(spark, tmp_path, lines, output):
    receipts = LandingZone(tmp_path / "receipts")

    def reconcile_batch(tx_id: str, epoch_s: int) -> list:
        lines.add(
            (1, "pay", tx_id, epoch_s), (2, "pay", f"{tx_id} alone", epoch_s + 100)
        )
        receipts.add((tx_id, "card", epoch_s + 1), ("", "card", epoch_s + 100))
        outputs = payments.reconcile(
            spark, lines.path, receipts.path, output, run=LIVE_RUN_CONFIG
        )
        return collect_sorted(outputs.read("matched", "unmatched_pay"), "tx_id")

    assert reconcile_batch("a", T) == [("a",)]
    delete_last_commits(output)
    assert reconcile_batch("b", T + 200) == [("a",), ("a alone",), ("b",)]


def test_sketch_and_mean_state_recover_after_crash(spark, tmp_path):
    schema = f"{BEHAVIOR.schema}, ts timestamp"
    events = LandingZone(tmp_path / "events", schema)
    event_time = datetime(2024, 3, 11)
    sketch_dir = str(tmp_path / "sketch")
    mean_dir = str(tmp_path / "mean")
    for users, config in [((1, 2), Run(pause=True)), ((2, 7), Run())]:
        for output in (sketch_dir, mean_dir):
            delete_last_commits(output)
        events.add(*[(*view(user, T), event_time) for user in users])
        visitor_outputs = traffic.estimate_visitors(
            spark, events.path, sketch_dir, run=config
        )
        mean_outputs = traffic.windowed_means(
            spark,
            events.path,
            mean_dir,
            schema,
            "ts",
            "user_id",
            size=60,
            slide=60,
            run=config,
        )
    assert [row[-1] for row in collect_sorted(visitor_outputs.read("visitors"))] == [3]
    assert collect_sorted(mean_outputs.read("means")) == [(T + 60, 4, 3.0)]


def test_batch_writes_state_only_for_its_own_users(spark, lines, output):
    for users in (range(500), [7]):
        lines.add(*[(user, IP, "fail", T) for user in users])
        outputs = logins.login_fail_pairs(
            spark, lines.path, output, run=LIVE_RUN_CONFIG
        )
    state_folders = Table(spark, f"{output}/_checkpoints/carried").folders()
    assert [spark.read.parquet(folder).count() for folder in state_folders] == [500, 1]
    assert collect_sorted(outputs.read("alerts"), "user_id") == [(7,)]


def test_new_offence_does_not_rewrite_earlier_day_partitions(spark, tmp_path, output):
    clicks = LandingZone(tmp_path / "clicks", AD_CLICKS.schema)
    first_day_folders = []
    for epoch_s in (T, T + 86_400):
        clicks.add(*[(1, 7, "north", "alpha", epoch_s)] * 2)
        outputs = ads.track_offenders(
            spark, clicks.path, output, cap=1, run=LIVE_RUN_CONFIG
        )
        first_day_folders += outputs.table("offences").folders(["2024-03-11"])
    assert first_day_folders[0] == first_day_folders[1]
    assert collect_sorted(outputs.read("offenders"), "user_id", "offences") == [(1, 2)]


def test_live_batch_with_out_of_order_seq_is_logged(spark, tmp_path, output, caplog):
    for seq in (20, 10):
        line = to_csv_line(1, IP, "fail", T)
        write_parquet(tmp_path / "lines" / f"{seq}.parquet", LINE_SCHEMA, [(seq, line)])
        outputs = logins.login_fail_pairs(
            spark, str(tmp_path / "lines"), output, run=LIVE_RUN_CONFIG
        )
    assert "went back from seq 20 to 10" in caplog.text
    assert collect_sorted(outputs.read("alerts"), "last_seq") == [(10,)]


def test_order_verdict_is_not_written_before_deadline(spark, tmp_path, output):
    events = LandingZone(tmp_path / "events", ORDERS.schema)

    def run_and_collect_verdicts():
        return collect_sorted(
            orders.order_deadlines(
                spark, events.path, output, run=LIVE_RUN_CONFIG
            ).read("verdicts")
        )

    events.add((1, "create", "", T), (1, "pay", "a", T + 5), (2, "create", "", T + 899))
    assert run_and_collect_verdicts() == []
    events.add((3, "create", "", T + 901))
    assert run_and_collect_verdicts() == [(1, T, T + 900, "paid")]


def test_paid_order_is_emitted_promptly_and_duplicate_payments_are_ignored(
    spark, lines, output
):
    lines.add((1, "create", "", T), (1, "pay", "a", T + 5), (2, "create", "", T + 6))
    outputs = orders.order_pay_status(spark, lines.path, output, run=LIVE_RUN_CONFIG)
    assert collect_sorted(outputs.read("paid", "exceptions")) == [(1, "paid", T, T + 5)]
    payments_behind_watermark = (
        (2, "pay", "b", T + 4),
        (3, "pay", "c", T),
        (4, "pay", "d", T - 999),
    )
    lines.add((1, "pay", "a", T + 700), *payments_behind_watermark)
    outputs = orders.order_pay_status(
        spark, lines.path, output, grace=orders.LIVE_GRACE_PERIOD
    )
    outcomes = collect_sorted(outputs.read("paid", "exceptions"), "order_id", "status")
    assert outcomes == [(1, "paid"), (2, "paid"), (3, "pay_without_create")]
    assert collect_sorted(outputs.read("late"), "order_id") == [(4,)]


def test_payment_after_grace_period_is_reported_as_unmatched(spark, lines, output):
    lines.add(
        *[(order, "create", "", T) for order in (1, 2)],
        (1, "pay", "a", T + 1200),
        (2, "pay", "b", T + 1201),
        (3, "create", "", T + 9000),
    )
    outputs = orders.order_pay_status(spark, lines.path, output, run=LIVE_RUN_CONFIG)
    assert collect_sorted(outputs.read("paid")) == []
    assert collect_sorted(outputs.read("exceptions"), "order_id", "status") == [
        (1, "paid_late"),
        (2, "pay_without_create"),
        (2, "timeout"),
    ]


def test_click_cap_warns_once_across_restart_and_resets_daily(spark, lines, output):
    def make_click(epoch_s: int) -> tuple:
        return 1, 7, "north", "alpha", epoch_s

    lines.add(make_click(T), make_click(T), make_click(T + 1))
    ads.ad_clicks_by_province(spark, lines.path, output, cap=2, run=LIVE_RUN_CONFIG)
    lines.add(make_click(T + 2), make_click(T + 86_400))
    outputs = ads.ad_clicks_by_province(
        spark, lines.path, output, cap=2, run=LIVE_RUN_CONFIG
    )
    assert collect_sorted(outputs.read("blacklist"), "day", "seq") == [
        (date(2024, 3, 11), 3)
    ]
    assert collect_sorted(outputs.read("passed"), "seq", "click_number") == [
        (1, 1),
        (2, 2),
        (5, 1),
    ]
    assert collect_sorted(outputs.read("dropped"), "seq", "click_number") == [
        (3, 3),
        (4, 4),
    ]


def test_wall_clock_cap_resets_on_processing_date_not_event_date(
    spark, tmp_path, output
):
    clicks = LandingZone(tmp_path / "clicks", AD_CLICKS.schema)
    # These time zones are 25 hours apart, so switching between them always changes the date.
    for zone in ("Pacific/Pago_Pago", "Pacific/Kiritimati"):
        clicks.add((1, 7, "north", "alpha", T), (1, 7, "north", "alpha", T + 86_400))
        outputs = ads.cap_by_wall_clock(
            spark, clicks.path, output, cap=1, zone=zone, run=LIVE_RUN_CONFIG
        )
    assert collect_sorted(outputs.read("passed"), "seq") == [(1,), (3,)]
    assert collect_sorted(outputs.read("blacklist"), "seq") == [(2,), (4,)]


def test_redelivered_events_are_deduplicated_after_restart(spark, tmp_path, output):
    for folder, config in [("first", Run(pause=True)), ("again", Run())]:
        events = LandingZone(tmp_path / "events" / folder, MARKETING.schema)
        events.add(
            *[("d1", "CLICK", "store", T * 1000)] * 2, ("d1", "CLICK", "store", None)
        )
        source = str(tmp_path / "events")
        outputs = marketing.marketing_without_redeliveries(
            spark, source, output, run=config
        )
    assert collect_sorted(outputs.read("counts")) == [(T + 3600, "store", "CLICK", 2)]
    assert collect_sorted(outputs.read("quarantine"), "reason") == [("no_time",)] * 2


def test_from_latest_skips_text_source_backlog(spark, tmp_path, output):
    topic_dir = tmp_path / "topic"
    topic_dir.mkdir()
    (topic_dir / "backlog.txt").write_text(to_csv_line(*view(1, T)) + "\n")
    traffic.page_views(
        spark, f"text:{topic_dir}", output, run=Run(from_latest=True, pause=True)
    )
    (topic_dir / "news.txt").write_text(
        "\r\n".join(to_csv_line(*view(user, T + 3600)) for user in (1, 2))
    )
    outputs = traffic.page_views(spark, f"text:{topic_dir}", output)
    assert collect_sorted(outputs.read("page_views")) == [(T + 7200, 2)]
    assert collect_sorted(outputs.read("quarantine")) == []
