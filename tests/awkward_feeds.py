"""Generates small feeds covering the edge cases that the schemas allow.

All data is synthetic, including the IP addresses and the corrupted lines. Timestamps cluster
around window boundaries and time limits, one hot key holds a third of each feed, rows are
duplicated, every column has nulls, and the files are not ordered by ``seq``.
"""

import random
from datetime import UTC, datetime
from pathlib import Path

from shoptide.plans.marketing import ANONYMOUS_DEVICE_ID
from shoptide.sources.feeds import (
    AD_CLICK_ARRIVALS,
    AD_CLICKS,
    BEHAVIOR,
    LINE_SCHEMA,
    LOGINS,
    MARKETING,
    ORDERS,
    RECEIPTS,
    REQUESTS,
)
from tests.support import to_csv_line, write_parquet

MIDNIGHT = 1_710_115_200
MEASUREMENT_SCHEMA = "ts timestamp, event_type string, value double"


def write_edge_case_feeds(
    output_dir: Path, seed: int = 0, disorder: int | None = None
) -> str:
    """Write every typed and raw feed to ``output_dir``.

    Rows arrive in random order. If ``disorder`` is set, they are at most that many seconds late.
    """
    rng = random.Random(seed)

    def assign_arrival_seq(
        rows: list[tuple], event_times: list[float | None]
    ) -> list[tuple]:
        seq_numbers = rng.sample(range(-len(rows), 20 * len(rows)), len(rows))
        if disorder is not None:
            arrival_times = [(ts or 0) + rng.uniform(0, disorder) for ts in event_times]
            rows = [
                rows[index]
                for index in sorted(range(len(rows)), key=arrival_times.__getitem__)
            ]
            seq_numbers.sort()
        return [(seq, *row) for seq, row in zip(seq_numbers, rows)]

    def write_table(name: str, schema: str, rows: list[tuple]) -> None:
        rng.shuffle(rows)
        for part in range(2):
            write_parquet(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                schema,
                rows[part::2],
            )

    for feed, generate_row, num_rows in [
        (BEHAVIOR, _random_behavior_event, 900),
        (AD_CLICKS, _random_click, 1500),
        (LOGINS, _random_login, 900),
        (ORDERS, _random_order_event, 500),
        (RECEIPTS, _random_receipt, 200),
        (MARKETING, _random_marketing_event, 400),
    ]:
        rows = [_inject_nulls(rng, generate_row(rng)) for _ in range(num_rows)]
        rows += rng.choices(rows, k=num_rows // 10)
        event_times = [row[-1] for row in rows]
        if feed is MARKETING:
            typed_rows = assign_arrival_seq(
                rows, [ts and ts // 1000 for ts in event_times]
            )
            write_table(
                feed.table,
                feed.schema,
                typed_rows + rng.choices(typed_rows, k=40) + typed_rows[99:100] * 200,
            )
        else:
            lines = [(_corrupt_line(rng, to_csv_line(*row)),) for row in rows]
            write_table(feed.table, feed.schema, assign_arrival_seq(rows, event_times))
            write_table(
                feed.lines_table, LINE_SCHEMA, assign_arrival_seq(lines, event_times)
            )
    event_times = [_random_time(rng) for _ in range(1200)]
    requests = [
        (_corrupt_line(rng, _random_request_line(rng, ts)),) for ts in event_times
    ]
    write_table(
        REQUESTS.lines_table, LINE_SCHEMA, assign_arrival_seq(requests, event_times)
    )
    write_table(
        "events",
        MEASUREMENT_SCHEMA,
        [_inject_nulls(rng, _random_measurement(rng)) for _ in range(200)],
    )
    click_arrivals = [
        (n, *_inject_nulls(rng, _random_click(rng)), MIDNIGHT * 1000 + n)
        for n in range(-500, 500)
    ]
    write_table(AD_CLICK_ARRIVALS.table, AD_CLICK_ARRIVALS.schema, click_arrivals)
    return str(output_dir)


def write_empty_feeds(output_dir: Path) -> str:
    """Write an empty table for every feed."""
    for feed in (BEHAVIOR, REQUESTS, AD_CLICKS, LOGINS, ORDERS, RECEIPTS, MARKETING):
        write_parquet(output_dir / f"{feed.table}.parquet", feed.schema, [])
        if feed.lines_table:
            write_parquet(output_dir / f"{feed.lines_table}.parquet", LINE_SCHEMA, [])
    write_parquet(output_dir / "events.parquet", MEASUREMENT_SCHEMA, [])
    return str(output_dir)


def _random_time(dice: random.Random) -> int:
    if dice.random() < 0.02:
        return dice.choice([-86_401, -1, 0, 1])
    offsets = [0, 0, 0, 0, 60, -300, 900, 1800, 3600, -86_400, -2 * 86_400, 86_400]
    return MIDNIGHT + dice.choice(offsets) + dice.randint(-6, 6)


def _random_skewed_key(dice: random.Random, max_cold_key: int) -> int:
    return 2**40 if dice.random() < 1 / 3 else dice.randint(-2, max_cold_key)


def _random_behavior_event(dice):
    event_type = dice.choice(
        ["pv"] * 6 + ["cart"] * 2 + ["buy"] * 3 + ["fav", "PV", " pv", "a,b"]
    )
    return (
        _random_skewed_key(dice, 25),
        _random_skewed_key(dice, 20),
        dice.randint(-1, 2),
        event_type,
        _random_time(dice),
    )


def _random_click(dice):
    user_id, ad_id = (
        (3, 7)
        if dice.random() < 1 / 3
        else (_random_skewed_key(dice, 25), dice.choice([7, 7, 7, 8]))
    )
    province = dice.choice(["north", "north", "North", "süd", ""])
    return (
        user_id,
        ad_id,
        province,
        dice.choice(["alpha", "alpha ", ""]),
        _random_time(dice),
    )


def _random_login(dice):
    user_id = _random_skewed_key(dice, 40)
    ip = dice.choice(
        [f"192.0.2.{(user_id + dice.randint(0, 1)) % 60 // 2}"] * 8 + ["", "::1"]
    )
    if ip == "::1" and 22 < user_id < 41:
        ip = f"2001:db8::{dice.randint(0, 999)}"
    return (
        user_id,
        ip,
        dice.choice(["fail"] * 9 + ["success"] * 3 + ["FAIL"]),
        _random_time(dice),
    )


def _random_transaction_id(dice) -> str:
    return dice.choice(
        ["", "00", "00", "00", *(f"t{dice.randint(0, 90)}" for _ in range(5))]
    )


def _random_order_event(dice):
    event_type = dice.choice(["create"] * 4 + ["pay"] * 4 + ["refund", "PAY"])
    return (
        _random_skewed_key(dice, 130),
        event_type,
        "" if event_type == "create" else _random_transaction_id(dice),
        _random_time(dice),
    )


def _random_receipt(dice):
    return (
        _random_transaction_id(dice),
        dice.choice(["card", "Card", "wallet", ""]),
        _random_time(dice),
    )


def _random_marketing_event(dice):
    device_id = dice.choice(
        [
            ANONYMOUS_DEVICE_ID,
            "",
            *(f"d{_random_skewed_key(dice, 40)}" for _ in range(8)),
        ]
    )
    event_type = dice.choice(
        ["CLICK"] * 4 + ["DOWNLOAD", "INSTALL"] * 2 + ["UNINSTALL", "uninstall"]
    )
    channel = dice.choice(["store", "Store", "start", "lost", "app marketing", ""])
    return (
        device_id,
        event_type,
        channel,
        _random_time(dice) * 1000 + dice.choice([0, 0, -1, 1]),
    )


def _random_request_line(dice, event_time: int) -> str:
    timestamp = datetime.fromtimestamp(event_time, UTC).strftime("%d/%m/%Y:%H:%M:%S")
    invalid_timestamps = [
        "30/02/2024:00:00:00",
        "1/3/2024:00:00:00",
        "11/03/2024:23:59:60",
    ]
    if dice.random() < 0.03:
        timestamp = dice.choice(invalid_timestamps)
    ip = dice.choice(
        ["198.51.100.7", "198.51.100.7", "", f"192.0.2.{dice.randint(0, 9)}"]
    )
    edge_case_urls = [
        "/",
        "/",
        "/a?x=/1",
        "/A",
        "/a#b/c",
        "//",
        "a",
        "?",
        "/\uff5e",
        "/\U0001f600",
    ]
    url = dice.choice([*edge_case_urls, f"/item/{dice.randint(0, 30)}"])
    return f"{ip} - - {timestamp} +0100 GET {url}"


def _random_measurement(dice):
    timestamp = datetime.fromtimestamp(
        _random_time(dice) + dice.choice([0, -0.5]), UTC
    ).replace(tzinfo=None)
    value = dice.choice([dice.random()] * 6 + [1e18, float("nan"), float("-inf")])
    return timestamp, dice.choice(["view", "View", ""]), value


def _inject_nulls(dice, row: tuple) -> tuple:
    return tuple(None if dice.random() < 0.03 else value for value in row)


def _corrupt_line(dice, line: str) -> str | None:
    if dice.random() > 0.12:
        return line
    return dice.choice(
        [
            None,
            "",
            line[:-14],
            line + "\r",
            line + ",more",
            line + ".5",
            line + "000",
            line + "\x7f",
            line + "\u00a0",
            "+00" + line,
            "\ufeff" + line,
            "9" * 19 + line,
            line.replace(",", "\t, "),
            line.replace(",", ";"),
            line.replace("1", "\u0661"),
        ]
    )
