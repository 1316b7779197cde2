"""Tests for language identification, the FTRL optimizer and temperature calibration."""

import zlib

import numpy as np
import pytest

from shoptide.llm.ftrl import Example, FtrlOptimizer, fit_temperature, log_softmax
from shoptide.llm.language_id import fit_language_model, ngram_counts
from shoptide.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    collect_multiset,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import connect_duckdb, collect_sorted


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    true_langs = dict(
        connect_duckdb(small_dir).sql("SELECT doc_id, lang FROM documents").fetchall()
    )
    rows = predicted_languages(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(true_langs)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == true_langs[row.doc_id] for row in held_out])
    assert accuracy >= 0.97
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.04)


def test_sampling_keeps_rare_languages_and_idf_uses_all_rows(spark):
    languages = ["aa"] * 300 + ["bb"] * 8 + ["cc"]
    rows = [
        (seed, generate_prose(seed, lang=lang), lang)
        for seed, lang in enumerate(languages)
    ]
    model = fit_language_model(
        create_documents_df(spark, rows + rows[:1] * 50), max_examples=30
    )
    test_rows = [
        (seed, generate_prose(seed, 30, lang), lang)
        for seed in (900, 901)
        for lang in SYLLABLES
    ]
    for lang, predicted in collect_sorted(
        model.predict(create_documents_df(spark, test_rows)), "lang", "lang_pred"
    ):
        assert predicted == lang

    buckets = np.concatenate(
        [ngram_counts(text)[0] for _, text, _ in rows + rows[:1] * 50]
    )
    doc_freqs = np.bincount(buckets, minlength=len(model.idf))
    np.testing.assert_allclose(model.idf, 1 + np.log(360 / (1 + doc_freqs)), rtol=1e-6)


def test_handles_edge_case_rows(spark, odd_docs):
    valid_rows = [
        (seed, generate_prose(seed, lang=lang), lang)
        for seed in range(20, 30)
        for lang in SYLLABLES
    ]
    invalid_rows = [(1, None, "xx"), (2, "123", "yy"), (None, generate_prose(0), None)]
    model = fit_language_model(
        with_conflicting_columns(create_documents_df(spark, valid_rows + invalid_rows))
    )
    assert model.languages == tuple(SYLLABLES)
    predictions = collect_multiset(
        model.predict(odd_docs), "text", "lang_pred", "score"
    )
    assert predictions.total() == len(EDGE_CASE_ROWS)
    for text, lang, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang in SYLLABLES and 1 / 3 <= score <= 1
        else:
            assert (lang, score) == ("und", 0)


def test_model_fit_on_empty_input_predicts_undetermined(odd_docs, no_docs):
    model = fit_language_model(no_docs)
    assert collect_multiset(model.predict(odd_docs), "lang_pred", "score") == {
        ("und", 0): len(EDGE_CASE_ROWS)
    }
    assert not collect_multiset(model.predict(no_docs), "lang_pred", "score")


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    examples = [
        Example(np.array([label, rng.integers(3, 500)]), np.array([1.0, 0.2]), label)
        for label in rng.integers(0, 3, 600)
    ]
    sparse, dense = (FtrlOptimizer(l1=l1).fit(examples, 500, 3) for l1 in (0.2, 0))
    assert (
        list(np.flatnonzero(sparse.any(axis=1)))
        == list(sparse[:3].argmax(axis=1))
        == [0, 1, 2]
    )
    assert dense.any(axis=1).sum() > 300


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(4000, 3))
    labels = [rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))]
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
