"""Tests for line-level quality rules and document-level metrics and filtering."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from shoptide.llm.quality_rules import LineRules, apply_quality_rules
from shoptide.llm.queries import rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import connect_duckdb, create_df, collect_sorted

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)

# Synthetic web page lines, mapped to the rule each violates (None if it passes).
LINES = {
    "A plain sentence.": None,
    "She said “enough.” Write to nobody@example.com": None,
    "Yes!": None,
    "这是一句话。后面还有": None,
    " \t": None,
    "Home | Products | About us.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "[ Read more... ]": "navigation",
    "© 2020 Example. All Rights Reserved.": "boilerplate",
    "The court read the privacy policy closely. "
    + "It found nothing amiss. " * 8: None,
    "a heading without an end": "punctuation",
    "version 2.0 of example.com": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.": "punctuation",
}


def reference_quality_metrics(doc_id: int | None, text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.encode().strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(5)
        }
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    n_symbols, n_dup_lines = len(re.findall("[#*$%&|<>]", text)), len(lines) - len(
        set(lines)
    )
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_reference_without_python_udf_or_shuffle(spark, no_docs, capsys):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a\n", "b ", "b\t", "B ", "é#\r\n", "\n", " \n", "<|> "]
    rows = EDGE_CASE_ROWS + [
        (i, "".join(rng.choices(fragments, k=i - 20))) for i in range(20, 140)
    ]
    rows += [(200 + count, "x " * count) for count in (4, 5, 6, 50_000)]
    result_df = apply_quality_rules(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = Counter(
        reference_quality_metrics(doc_id, text or "") for doc_id, text in rows
    )
    assert collect_multiset(result_df, "doc_id", *METRIC_COLUMNS) == expected
    assert not collect_multiset(result_df.filter("kept AND base_failed"), "doc_id")
    assert not re.search("Python|Exchange", physical_plan(result_df, capsys))
    assert not collect_multiset(apply_quality_rules(no_docs), "kept", *METRIC_COLUMNS)


def test_reports_violated_rule_for_each_line(spark):
    lines_df = create_df(spark, "line string", [(line,) for line in LINES])
    assert (
        dict(lines_df.select("line", LineRules().broken(col("line"))).collect())
        == LINES
    )


def test_rejects_documents_with_over_40_percent_of_text_removed(spark):
    valid_line = "One two three four five six seven eight nine ten and eleven."
    rows = [
        (removed_chars, f"Home\n{valid_line}\n\n{'x' * (removed_chars - 4)}")
        for removed_chars in (40, 41)
    ]
    result_df = apply_quality_rules(create_documents_df(spark, rows))
    assert collect_sorted(
        result_df, "doc_id", "clean_text", "broken_rules", "lost_share", "kept"
    ) == [
        (40, f"{valid_line}\n", ["navigation", "punctuation"], 0.4, True),
        (41, f"{valid_line}\n", ["navigation", "punctuation"], 41 / 101, False),
    ]


def test_line_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, small_dir
):
    labels = dict(
        connect_duckdb(small_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    rows = rule_verdicts(spark, small_dir).filter("NOT base_failed").collect()
    confusion_matrix = Counter((labels.get(row.doc_id), row.kept) for row in rows)
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
