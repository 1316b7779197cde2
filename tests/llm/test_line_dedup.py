"""Tests for line deduplication and the underlying sorted run store."""

import math
import random
from collections import Counter

import pytest

from shoptide.llm.line_dedup import dedup_batch, dedup_lines
from shoptide.llm.queries import deduplicated_lines, sql
from shoptide.llm.sorted_runs import RUN_SCHEMA, SORTED_BUCKET_SCAN_CONF, SortedRunStore
from shoptide.session import session_settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    physical_plan,
)
from tests.support import assert_matches_sql, create_df, collect_sorted

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")

# Edge cases for the dedup key: letter case, surrounding whitespace and the 10-code-point minimum.
EDGE_CASE_LINES = [
    "Shared Footer",
    " shared footer\r",
    "\x0bSHARED FOOTER\x0c",
    "shared  footer",
    "",
    "   ",
    "123456789",
    " 123456789 ",
    "1234567890",
    "😀" * 9,
    "😀" * 10,
    "École du soir",
    "école du soir",
    "ÉCOLE DU SOIR",
    "\u00a0shared footer",
]


def reference_line_dedup(rows) -> Counter:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    split_docs = [
        (i, math.inf if i is None else i, (text or "").split("\n")) for i, text in rows
    ]
    min_rank_by_key = {}
    for _, rank, lines in sorted(split_docs, key=lambda row: row[1], reverse=True):
        min_rank_by_key.update(dict.fromkeys(map(normalize, lines), rank))
    expected = Counter()
    for doc_id, rank, lines in split_docs:
        retained_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or min_rank_by_key[normalize(line)] == rank
        ]
        expected[
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(lines) - len(retained_lines),
        ] += 1
    return expected


def test_query_matches_reference_sql(spark, small_dir):
    result_df = deduplicated_lines(spark, small_dir)
    assert assert_matches_sql(result_df, small_dir, sql("deduplicated_lines")) > 0


@pytest.mark.parametrize("batches", [1, 5])
def test_dedup_matches_brute_force_for_any_batch_count(spark, batches):
    rng = random.Random(0)
    lines = EDGE_CASE_LINES + [f"line number {number}" for number in range(60)]
    rows = [
        (i, "\n".join(rng.choices(lines, k=8))) for i in rng.sample(range(-99, 99), 50)
    ]
    deduped_df = dedup_lines(create_documents_df(spark, rows), batches=batches)
    assert collect_multiset(deduped_df, *RESULT_COLUMNS) == reference_line_dedup(rows)


def test_handles_edge_case_rows_without_python_udfs(odd_docs, no_docs, capsys):
    deduped_df = dedup_lines(odd_docs, batches=2)
    assert collect_multiset(deduped_df, *RESULT_COLUMNS) == reference_line_dedup(
        EDGE_CASE_ROWS
    )
    assert set(collect_multiset(deduped_df, "row", "lost", "document")) == {
        ("theirs",) * 3
    }
    assert "Python" not in physical_plan(deduped_df, capsys)
    assert not collect_multiset(dedup_lines(no_docs), *RESULT_COLUMNS)


def test_incremental_dedup_survives_restart_and_is_idempotent(spark, output):
    def process_batch(batch_id: str, *rows) -> list:
        deduped_df = dedup_batch(
            create_documents_df(spark, rows), SortedRunStore(spark, output), batch_id
        )
        return collect_sorted(deduped_df, "doc_id", "text")

    assert process_batch("monday", (7, "a line of monday")) == [(7, "a line of monday")]
    for _ in range(2):
        tuesday_rows = (1, "a line of monday\na line of tuesday"), (
            2,
            "A line of Tuesday",
        )
        assert process_batch("tuesday", *tuesday_rows) == [
            (1, "a line of tuesday"),
            (2, ""),
        ]


def test_runs_are_compacted_and_joined_without_reshuffling(spark, output, capsys):
    def create_hashes_df(values):
        return create_df(spark, RUN_SCHEMA, [(value, -value, 0) for value in values])

    store = SortedRunStore(spark, output, fanout=2)
    for batch in range(5):
        new_hashes_df = store.add(str(batch), create_hashes_df(range(10 * batch + 10)))
        assert collect_sorted(new_hashes_df, "high") == [
            (value,) for value in range(10 * batch, 10 * batch + 10)
        ]
    assert list(map(len, store.levels)) == [1, 0, 1]
    with session_settings(spark, SORTED_BUCKET_SCAN_CONF):
        plan = physical_plan(store.unseen(create_hashes_df(range(99))), capsys)
    assert list(map(plan.count, ("SortMergeJoin", "Exchange", "- Sort ["))) == [
        2,
        1,
        1,
    ], plan
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
