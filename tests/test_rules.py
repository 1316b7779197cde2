"""Boundary tests for the business rules, on small synthetic datasets."""

from datetime import date

from shoptide.operators.sliding import SlidingWindows
from shoptide.plans import ads, behavior, items, logins, orders, payments, traffic, urls
from shoptide.sources.feeds import AD_CLICKS, BEHAVIOR, LOGINS, ORDERS, RECEIPTS
from tests.awkward_feeds import MIDNIGHT as T
from tests.support import create_df, prepend_seq, collect_sorted


def create_events_df(spark, feed, rows):
    return create_df(spark, feed.schema, prepend_seq(rows))


def create_logins_df(spark, *rows):
    return create_events_df(
        spark,
        LOGINS,
        ((user_id, "192.0.2.1", event_type, ts) for user_id, event_type, ts in rows),
    )


def test_boundary_view_falls_in_next_window_and_ties_break_by_lowest_item_id(spark):
    views = [(9, 0), (8, 9), (7, 9), (7, 10)]
    events_df = create_events_df(
        spark, BEHAVIOR, ((1, item_id, 1, "pv", ts) for item_id, ts in views)
    )
    ranking_df = items.hot_items(events_df, SlidingWindows(10, 10), top=2)
    assert collect_sorted(ranking_df) == [(10, 1, 7, 1), (10, 2, 8, 1), (20, 1, 7, 1)]


def test_visitor_is_counted_once_per_window(spark):
    views = [(1, 0), (1, 3599), (None, 5), (1, 3600)]
    events_df = create_events_df(
        spark, BEHAVIOR, ((user_id, 1, 1, "pv", ts) for user_id, ts in views)
    )
    assert collect_sorted(traffic.page_views(events_df)) == [(3600, 3), (7200, 1)]
    assert collect_sorted(traffic.count_unique_visitors(events_df)) == [
        (3600, 1),
        (7200, 1),
    ]


def test_session_continues_after_gap_of_exactly_30_minutes(spark):
    events_df = create_events_df(
        spark, BEHAVIOR, ((1, 1, 1, "pv", ts) for ts in (0, 1800, 3601))
    )
    assert collect_sorted(
        behavior.sessionise_events(events_df), "start_s", "end_s"
    ) == [(0, 1800), (3601, 3601)]


def test_late_request_is_counted_only_in_open_windows(spark):
    requests_df = create_df(
        spark, "seq bigint, url string, epoch_s bigint", [(1, "/", 80), (2, "/a", 0)]
    )
    ranking_df = urls.rank_hot_urls_with_lateness(
        requests_df, SlidingWindows(80, 10)
    ).filter("url = '/a'")
    expected_late_counts = [(window_end, 1) for window_end in range(20, 80, 10)]
    assert collect_sorted(ranking_df, "window_end", "late_cnt") == [
        *expected_late_counts,
        (80, 0),
    ]


def test_click_cap_uses_arrival_order_and_day_in_given_timezone(spark):
    clicks_df = create_events_df(
        spark, AD_CLICKS, ((1, 7, "", "", T + offset) for offset in (-1, 9, 8, 7, 6))
    )
    warning_cols = ("day", "warning_seq", "click_count")
    assert collect_sorted(ads.build_blacklist(clicks_df, cap=2), *warning_cols) == [
        (date(2024, 3, 11), 4, 4)
    ]
    assert collect_sorted(ads.build_blacklist(clicks_df, cap=4)) == []
    assert collect_sorted(
        ads.build_blacklist(clicks_df, 4, "America/Lima"), *warning_cols
    ) == [(date(2024, 3, 10), 5, 5)]


def test_arrival_order_and_event_time_order_detect_different_failure_pairs(spark):
    events_df = create_logins_df(
        spark,
        *[(1, "fail", ts) for ts in (20, 22, 21)],
        *[
            (2, event_type, 20)
            for event_type in ("fail", "success", "fail", None, "fail")
        ],
        *[(3, "fail", ts) for ts in (20, 23)],
    )
    pairs_df = logins.compare_failure_pair_rules(events_df).drop(
        "first_seq", "last_seq"
    )
    assert collect_sorted(pairs_df) == [
        (1, 20, 21, False, True),
        (1, 21, 22, False, True),
        (1, 22, 21, True, False),
    ]
    assert collect_sorted(logins.detect_failure_bursts(events_df)) == [
        (1, 1, 20, 22, 3)
    ]


def test_account_takeover_requires_three_failures_then_quick_success_from_new_ip(spark):
    def build_attempts(user_id: int, num_failures: int, delay_s: int) -> list[tuple]:
        return [(user_id, "fail", 100)] * num_failures + [
            (user_id, "success", 100 + delay_s)
        ]

    attempts = (
        build_attempts(1, 3, 59)
        + build_attempts(2, 3, 60)
        + build_attempts(3, 2, 1)
        + build_attempts(4, 3, 1)
    )
    events_df = create_logins_df(spark, *attempts, (4, "success", 0))
    assert collect_sorted(
        logins.detect_account_takeovers(events_df), "user_id", "fails"
    ) == [(1, 3)]


def test_payment_at_deadline_is_late_and_payment_before_create_depends_on_rule(spark):
    pay_delays = {1: 0, 2: 899, 3: 900, 4: -5}
    rows = [(order_id, "create", "", T) for order_id in (*pay_delays, 5)]
    rows += [
        (order_id, "pay", "", T + delay_s)
        for order_id, delay_s in (pay_delays | {6: 0}).items()
    ]
    events_df = create_events_df(spark, ORDERS, rows)
    timeout_statuses = [
        status
        for _, status in collect_sorted(
            orders.detect_order_timeouts(events_df), "order_id", "status"
        )
    ]
    pay_statuses = [
        row[1]
        for row in collect_sorted(
            orders.with_pay_status(orders.build_order_states(events_df))
        )
    ]
    assert timeout_statuses == ["paid", "paid", "timeout", "timeout", "timeout"]
    assert pay_statuses == [
        "paid",
        "paid",
        "paid_late",
        "paid",
        "timeout",
        "pay_without_create",
    ]


def test_receipt_matches_within_five_seconds_of_payment(spark):
    lags = (-6, -5, 0, 5, 6)
    payments_df = create_events_df(
        spark, ORDERS, ((lag, "pay", f"t{lag}", T) for lag in lags)
    )
    receipts_df = create_events_df(
        spark, RECEIPTS, ((f"t{lag}", "card", T + lag) for lag in lags)
    )
    assert collect_sorted(
        payments.interval_join_receipts(payments_df, receipts_df), "order_id"
    ) == [(-5,), (0,), (5,)]
    assert collect_sorted(
        payments.reconcile(payments_df, receipts_df).groupBy("status").count()
    ) == [
        ("matched", 3),
        ("unmatched_pay", 2),
        ("unmatched_receipt", 2),
    ]
