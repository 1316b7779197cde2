"""Tests for the pairwise quality model and its quantile cutoff."""

import zlib

import numpy as np
import pytest

from shoptide.llm.quality_classifier import (
    fit_on_labels,
    fit_on_preferences,
    minimise_logistic_loss,
    quantile_cutoff,
)
from shoptide.llm.queries import quality_scores
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    build_document_rows,
    generate_junk_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import connect_duckdb, create_df, collect_sorted, write_parquet

LABEL_SCHEMA = "doc_id bigint, quality int"
LABELED_DOCS = [
    (doc_id, generate_prose(doc_id) if doc_id % 5 else generate_junk_text(doc_id))
    for doc_id in range(100, 300)
]
LABELS = [(doc_id, int(doc_id % 5 > 0)) for doc_id, _ in LABELED_DOCS]


def test_held_out_predictions_meet_minimum_recall(spark, small_dir):
    true_labels = dict(
        connect_duckdb(small_dir).sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    rows = quality_scores(spark, small_dir).collect()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label, min_recall in [(1, 0.97), (0, 0.85)]:
        is_correct = [
            r.predicted == label
            for r in rows
            if r.held_out and true_labels.get(r.doc_id) == label
        ]
        assert np.mean(is_correct) >= min_recall


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def compute_scores(name: str, labels: list) -> list:
        write_parquet(
            tmp_path / name / "documents.parquet",
            DOCUMENT_SCHEMA,
            build_document_rows(LABELED_DOCS),
        )
        write_parquet(tmp_path / name / "labels.parquet", LABEL_SCHEMA, labels)
        return collect_sorted(quality_scores(spark, str(tmp_path / name)))

    flipped_labels = [
        (i, label ^ (zlib.crc32(str(i).encode()) % 5 == 0)) for i, label in LABELS
    ]
    assert compute_scores("true", LABELS) == compute_scores("flipped", flipped_labels)


def test_rejection_rate_reflects_corpus_not_label_distribution(spark):
    docs = create_documents_df(spark, LABELED_DOCS)
    imbalanced_labels = [
        (doc_id, label) for doc_id, label in LABELS if not label or doc_id < 125
    ]
    scored_df = fit_on_labels(
        docs, create_df(spark, LABEL_SCHEMA, imbalanced_labels)
    ).score(docs)
    assert collect_sorted(scored_df, "doc_id", "predicted") == LABELS


def test_preference_model_rejects_documents_below_given_quantile(spark):
    docs = create_documents_df(spark, LABELED_DOCS)
    pairs = [(worse_id + 1, worse_id) for worse_id in range(100, 200, 5)] + [
        (None, 100),
        (101, 999),
    ]
    model = fit_on_preferences(
        docs, create_df(spark, "better_id bigint, worse_id bigint", pairs), 0.5
    )
    rejected_ids = {
        doc_id
        for doc_id, predicted in collect_sorted(
            model.score(docs), "doc_id", "predicted"
        )
        if not predicted
    }
    assert rejected_ids >= set(range(100, 300, 5))
    assert len(rejected_ids) == pytest.approx(100, abs=3)


def test_newton_solver_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    feature_diffs = rng.normal(size=(40_000, 3))
    is_preferred = rng.random(len(feature_diffs)) < 1 / (
        1 + np.exp(-feature_diffs @ true_weights)
    )
    fitted_weights = minimise_logistic_loss(
        feature_diffs * np.where(is_preferred, 1, -1)[:, None]
    )
    np.testing.assert_allclose(fitted_weights, true_weights, atol=0.06)


@pytest.mark.parametrize(
    "share, cutoff", [(0, -1), (0.05, -1), (0.3, 1), (0.6, 3), (1, 5)]
)
def test_cutoff_does_not_split_tied_scores(share, cutoff):
    assert (
        quantile_cutoff(np.array([0.0, 2.0, 4.0]), np.array([1, 8, 1]), share) == cutoff
    )


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + LABELED_DOCS)
    )
    labels_df = create_df(
        spark, LABEL_SCHEMA, [*LABELS, *LABELS[:3], (None, 1), (9, None), (999, 0)]
    )
    predictions = collect_multiset(
        fit_on_labels(docs, labels_df).score(docs), "text", "score", "predicted"
    )
    assert predictions.total() == len(EDGE_CASE_ROWS + LABELED_DOCS)
    assert len(predictions) == len({text for _, text in EDGE_CASE_ROWS + LABELED_DOCS})
    for text, score, predicted in predictions:
        assert (
            0 <= score <= 1 if text and text.strip() else (score, predicted) == (0, 0)
        )


def test_single_class_model_accepts_all_non_blank_texts(spark, odd_docs, no_docs):
    positive_labels_df = create_df(spark, LABEL_SCHEMA, [(4, 1), (5, 1)])
    scored_df = fit_on_labels(odd_docs, positive_labels_df).score(odd_docs)
    assert set(collect_multiset(scored_df.filter("predicted = 0"), "doc_id")) == {
        (1,),
        (2,),
        (3,),
        (None,),
    }
    assert (
        fit_on_labels(no_docs, positive_labels_df)
        .score(no_docs)
        .select("score")
        .count()
        == 0
    )
