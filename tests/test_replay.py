"""Tests for replaying stored input in bounded micro-batches in arrival order, on synthetic data."""

import os
from pathlib import Path

import pytest

from shoptide.jobs import logins, payments, traffic
from shoptide.operators import sequences
from shoptide.queries.support import sql
from shoptide.session import session_settings
from shoptide.sources.feeds import BEHAVIOR, LINE_SCHEMA
from shoptide.streaming.job import Run
from tests.awkward_feeds import MIDNIGHT as T
from tests.support import (
    to_csv_line,
    prepend_seq,
    stream_progress,
    collect_sorted,
    write_parquet,
)

pytestmark = pytest.mark.usefixtures("few_tasks")

RECONCILIATION_TABLES = ["order_lines", "receipt_lines"]


def write_text_files(directory: Path, *file_contents: list[tuple]) -> str:
    """Write text files with identical modification times and return their source URI."""
    directory.mkdir()
    for index, rows in enumerate(file_contents):
        (directory / f"{index}.txt").write_text(
            "".join(to_csv_line(*row) + "\n" for row in rows)
        )
        os.utime(directory / f"{index}.txt", (T, T))
    return f"text:{directory}"


def test_state_is_bounded_by_batch_size_and_source_is_read_once(
    spark, tmp_path, output
):
    lines = [
        (to_csv_line(n % 7, "192.0.2.1", "fail", T + n - n % 3 * 10),)
        for n in range(4000)
    ]
    source = write_parquet(
        tmp_path / "lines.parquet", LINE_SCHEMA, prepend_seq(lines)[::-1]
    )
    state_metrics_conf = {
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
    }
    with session_settings(spark, state_metrics_conf), stream_progress() as batches:
        logins.login_fail_pattern(spark, source, output, run=Run(batch_rows=1000))
    assert (
        1000
        <= max(op.numRowsTotal for batch in batches for op in batch.stateOperators)
        < 1100
    )
    source_progress = (src for batch in batches for src in batch.sources)
    assert (
        sum(
            src.numInputRows
            for src in source_progress
            if "lines.parquet" in src.description
        )
        == 4000
    )


def test_batch_loads_previous_failures_only_for_its_users(
    spark, tmp_path, output, monkeypatch
):
    adjacent_pairs = sequences.adjacent_pairs
    row_counts = []

    def adjacent_pairs_spy(df, *args):
        row_counts.append(df.count())
        return adjacent_pairs(df, *args)

    monkeypatch.setattr(sequences, "adjacent_pairs", adjacent_pairs_spy)
    lines = [
        (to_csv_line(user_id, "192.0.2.1", "fail", T),) for user_id in [*range(119), 0]
    ]
    source = write_parquet(tmp_path / "lines.parquet", LINE_SCHEMA, prepend_seq(lines))
    outputs = logins.login_fail_pairs(spark, source, output, run=Run(batch_rows=40))
    assert collect_sorted(outputs.read("alerts"), "user_id") == [(0,)]
    assert sum(row_counts) == len(lines) + 1


def test_split_text_files_with_same_mtime_get_ordered_sequence_numbers(
    spark, tmp_path, output
):
    attempts = [
        (1, "192.0.2.1", event_type, T + n)
        for n in range(150)
        for event_type in ("fail", "success")
    ]
    source = write_text_files(tmp_path / "logins", attempts[:200], attempts[200:])
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        outputs = logins.login_fail_pairs(spark, source, output)
    events_df = outputs.read("events")
    assert collect_sorted(
        events_df, "seq", "user_id", "ip", "event_type", "epoch_s"
    ) == prepend_seq(attempts)
    assert collect_sorted(outputs.read("alerts")) == []


def test_receipts_without_id_in_separate_files_are_not_deduplicated(
    spark, tmp_path, output
):
    receipts_source = write_text_files(tmp_path / "receipts", *[[("", "card", T)]] * 2)
    outputs = payments.reconcile(
        spark, write_text_files(tmp_path / "orders"), receipts_source, output
    )
    assert collect_sorted(outputs.read("unmatched_receipt"), "receipt_seq") == [
        (1,),
        (2,),
    ]


def test_sessionization_handles_full_bigint_timestamp_range(spark, tmp_path, output):
    start_times = [-(2**63), -900, 10**15, 2**63 - 3602]
    events = [
        (1, 1, 1, "pv", start + offset)
        for start in start_times
        for offset in (0, 1800, 3601)
    ]
    source = write_parquet(
        tmp_path / "events.parquet", BEHAVIOR.schema, prepend_seq(events)
    )
    sessions_df = traffic.user_visits(
        spark, source, output, run=Run(batch_rows=7)
    ).read("visits")
    expected = [
        (start + a, start + b)
        for start in start_times
        for a, b in [(0, 1800), (3601, 3601)]
    ]
    assert collect_sorted(sessions_df, "start_s", "end_s") == expected
