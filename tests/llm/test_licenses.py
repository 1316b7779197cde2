"""Tests for license scanning and the underlying containment join. All documents are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

import pytest

from shoptide.llm.containment import containment_join
from shoptide.llm.license_templates import LICENSE_PHRASES, LICENSE_TEMPLATES
from shoptide.llm.licenses import scan_licenses
from shoptide.llm.queries import license_findings
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    build_document_rows,
)
from tests.support import collect_sorted, write_parquet

WRAPPED_NOTICE = """\
 * Redistribution and use in source and binary forms, with or without
 * modification, are hereby permitted provided that the following
 * conditions are met."""

NOTICES = [
    (
        20,
        "MIT-License, mit\nlicense; the Apache.\nLicense (GNU general_public LICENSE)",
    ),
    (21, "submit license, mit licenses, mit\u00a0license, MİT license"),
    (22, f"Two words.\n{WRAPPED_NOTICE}\nAll rights reserved."),
    (23, "All of them reserved their rights."),
    (24, f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0, or under the MIT License."),
    (24, "Licensed under the Apache License, Version 1.1"),
    (None, "GNU Lesser General Public License"),
]


def tokenize_words(text: str) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.encode().lower().decode()
    )


def reference_license_match(doc_id: int | None, text: str) -> tuple:
    words = tokenize_words(text)
    phrase_matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    block_bigrams = [
        set(pairwise(tokenize_words(block)))
        for block in re.split(r"[.!?\n][ \t\r]*\n", text)
    ]
    all_matches = [(1.0, label) for _, label in phrase_matches]
    for label, templates in LICENSE_TEMPLATES.items():
        for template_bigrams in (
            set(pairwise(tokenize_words(template))) for template in templates
        ):
            max_containment = max(
                len(template_bigrams & bigrams) for bigrams in block_bigrams
            ) / len(template_bigrams)
            all_matches += [(max_containment, label)] * (max_containment >= 0.8)
    starts = [start for start, _ in phrase_matches]
    labels = (
        ",".join(sorted({label for _, label in matches}))
        for matches in (phrase_matches, all_matches)
    )
    start_bounds = min(starts, default=None), max(starts, default=None)
    return (
        doc_id,
        len(words),
        len(phrase_matches),
        *start_bounds,
        *labels,
        max(all_matches, default=[0.0])[0],
    )


def test_query_matches_brute_force(spark, tmp_path):
    rows = EDGE_CASE_ROWS + NOTICES + NOTICES[:1]
    write_parquet(
        tmp_path / "documents.parquet", DOCUMENT_SCHEMA, build_document_rows(rows)
    )
    expected = Counter(
        reference_license_match(doc_id, text or "") for doc_id, text in rows
    )
    assert collect_multiset(license_findings(spark, str(tmp_path)), "*") == expected


def test_locates_wrapped_and_modified_notice(spark):
    (matches,), (no_matches,) = collect_sorted(
        scan_licenses(create_documents_df(spark, NOTICES[2:4])), "matches"
    )[::-1]
    assert list(map(tuple, matches)) == [
        (2, 22, "bsd", 0.95),
        (24, 3, "all-rights-reserved", 1),
    ]
    assert no_matches == []


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_returns_each_matching_pair_exactly_once(spark, threshold):
    rng = random.Random(0)
    templates = [set(rng.sample(range(16), rng.randint(1, 10))) for _ in range(25)]
    token_sets = [rng.sample(range(16), rng.randint(0, 14)) for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(token_sets)), "id int, tokens array<int>")
    joined_df = containment_join(df, templates, threshold)
    assert collect_sorted(joined_df, "id", "template", "containment") == [
        (row_id, template_id, containment)
        for row_id, tokens in enumerate(token_sets)
        for template_id, template in enumerate(templates)
        if (containment := len(template.intersection(tokens)) / len(template))
        >= threshold
    ]


def test_handles_conflicting_columns_and_empty_input(odd_docs, no_docs):
    assert collect_multiset(scan_licenses(odd_docs), "score") == {
        (0.0,): len(EDGE_CASE_ROWS)
    }
    assert not collect_multiset(scan_licenses(no_docs), "doc_id", "labels", "score")


def test_rejects_single_word_template(no_docs):
    with pytest.raises(ValueError):
        scan_licenses(no_docs, templates={"vague": ["license"]})
