"""Tests for raking a corpus to target marginals and sampling with the fitted weights."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from shoptide.llm.documents import text_or_empty, split_words
from shoptide.llm.mixing import TargetMarginal, lexical_topic, mix_to_targets
from shoptide.llm.queries import mixed_sample
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    physical_plan,
    with_conflicting_columns,
)
from tests.support import create_df

SCHEMA = "doc_id bigint, source string, lang string, topic int, tokens bigint"
TARGETS = {
    "source": {"web": 0.5, "books": 0.3, None: 0.2},
    "lang": {"aa": 0.5, "bb": 0.5},
    "topic": {0: 0.25, 1: 0.75},
}


def generate_skewed_rows() -> list[tuple]:
    rng, rows = random.Random(0), []
    for doc_id in range(12_000):
        (source,) = rng.choices(["web", "books", None], [6, 2, 2])
        (lang,) = rng.choices(["aa", "bb"], [3, 1] if source == "web" else [1, 1])
        rows.append((doc_id, source, lang, rng.randint(0, 1), rng.randint(1, 100)))
    return rows


def sum_by_column(rows, column: str, value_fn) -> dict:
    sums = Counter()
    for row in rows:
        sums[row[column]] += value_fn(row)
    return dict(sums)


def test_meets_all_marginals_and_matches_reference_raking(spark, capsys):
    marginals = {
        name: TargetMarginal(col(name), weights) for name, weights in TARGETS.items()
    }
    mixed_df = mix_to_targets(
        create_df(spark, SCHEMA, generate_skewed_rows()), col("tokens"), marginals, 0.3
    )
    assert "Python" not in physical_plan(mixed_df, capsys)
    rows = mixed_df.collect()
    token_budget = 0.3 * sum(row.tokens for row in rows)
    for name, shares in TARGETS.items():
        expected = sum_by_column(
            rows, name, lambda row: row.tokens * row.probability / token_budget
        )
        sampled = sum_by_column(
            rows, name, lambda row: row.tokens * row.selected / token_budget
        )
        assert expected == pytest.approx(shares, rel=2e-3)
        assert sampled == pytest.approx(shares, rel=0.1)

    cells = [
        tuple(list(TARGETS[name]).index(row[name]) for name in TARGETS) for row in rows
    ]
    token_counts = np.zeros((3, 2, 2))
    np.add.at(token_counts, tuple(zip(*cells)), [row.tokens for row in rows])
    fitted = token_counts.copy()
    for axis, shares in list(enumerate(TARGETS.values())) * 100:
        marginal_totals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
        fitted *= (
            token_budget
            * np.reshape(list(shares.values()), marginal_totals.shape)
            / marginal_totals
        )
    reference_probs = [fitted[cell] / token_counts[cell] for cell in cells]
    np.testing.assert_allclose(
        [row.probability for row in rows], reference_probs, rtol=2e-3
    )


def test_keeps_all_of_scarce_source_and_drops_unlisted_source(spark, as_if_huge):
    marginals = {
        "source": TargetMarginal(col("source"), {"web": 1, "books": 3, "absent": 5})
    }
    rows = mix_to_targets(
        create_df(spark, SCHEMA, generate_skewed_rows()), col("tokens"), marginals
    ).collect()
    token_counts = sum_by_column(rows, "source", lambda row: row.tokens)
    assert sum_by_column(rows, "source", lambda row: row.tokens * row.selected) == {
        "books": token_counts["books"],
        None: 0,
        "web": pytest.approx(sum(token_counts.values()) / 8, rel=0.1),
    }


def test_query_rebalances_every_marginal(spark, small_dir):
    rows = mixed_sample(spark, small_dir).collect()
    assert len(rows) == 1000
    for name in ("source", "lang", "topic"):
        token_counts = sum_by_column(rows, name, lambda row: row.n_tokens)
        scale = (
            0.5
            * sum(token_counts.values())
            / sum(tokens**0.7 for tokens in token_counts.values())
        )
        targets = {
            key: min(tokens, scale * tokens**0.7)
            for key, tokens in token_counts.items()
        }
        expected = sum_by_column(rows, name, lambda row: row.n_tokens * row.probability)
        assert expected == pytest.approx(targets, rel=0.01)


def test_sampling_edge_case_rows_is_independent_of_partitioning(spark, no_docs):
    rows = [
        (*row, "aa" if row[0] else None, None if row[1] else "web")
        for row in EDGE_CASE_ROWS
    ]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    words = split_words(text_or_empty())
    marginals = {
        "source": TargetMarginal(col("source")),
        "topic": TargetMarginal(lexical_topic(words, 1)),
    }

    def mix_and_collect(df) -> Counter:
        tokens = when(col("text").isNotNull(), size(words) - 1)
        mixed_df = mix_to_targets(df, tokens, marginals)
        return collect_multiset(
            mixed_df.select("doc_id", F.round("probability", 9), "selected"), "*"
        )

    result = mix_and_collect(docs)
    assert result == mix_and_collect(docs.repartition(3)) and result.total() == len(
        EDGE_CASE_ROWS
    )
    assert all(
        0 <= probability <= 1 and selected is not None
        for _, probability, selected in result
    )
    assert [count for row, count in result.items() if row[0] == 9] == [2]
    assert not mix_and_collect(no_docs)


def test_rejects_invalid_settings(no_docs):
    with pytest.raises(ValueError):
        TargetMarginal(col("source"), {"web": -1})
    with pytest.raises(ValueError):
        mix_to_targets(
            no_docs, col("n_chars"), {"lang": TargetMarginal(col("lang"))}, keep_share=2
        )
