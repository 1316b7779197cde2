"""Tests for I-Match lexicons, fingerprints and fingerprint similarity."""

import math
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import regex
from pyspark.sql.functions import avg, col
from xxhash import xxh32_hexdigest, xxh64_digest

from shoptide.llm.imatch import build_lexicon, fingerprint_similarity, with_fingerprints
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_multiset,
    create_documents_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted

CORPUS = EDGE_CASE_ROWS + [
    (seed, generate_prose(seed, 300)) for seed in range(100, 250)
]
HOT_TEXT = generate_prose(7, 300)


def terms(text: str | None) -> set[int]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        int.from_bytes(xxh64_digest(word.encode(), 42), signed=True) for word in words
    }


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(with_conflicting_columns(create_documents_df(spark, CORPUS)))


@pytest.fixture(scope="module")
def in_band() -> set[int]:
    doc_freqs = Counter(term for _, text in CORPUS for term in terms(text))
    return {term for term, count in doc_freqs.items() if 2 <= count <= len(CORPUS) / 10}


def test_lexicon_selects_terms_in_idf_range_over_all_rows(spark, lexicon, in_band):
    assert {term for (term,) in lexicon.terms.collect()} == in_band
    rows = [(1, "often twice once"), (2, "often twice"), (3, "often"), (4, "often")]
    narrow_lexicon = build_lexicon(
        create_documents_df(spark, rows), (0.1, math.log(3)), min_documents=1
    )
    assert {term for (term,) in narrow_lexicon.terms.collect()} == terms("twice")


def test_broadcast_and_join_paths_hash_sorted_lexicon_terms(odd_docs, lexicon, in_band):
    result_dfs = (
        with_fingerprints(odd_docs, lexicon, most_broadcast_terms=n)
        for n in (lexicon.size, 0)
    )
    broadcast_result, join_result = (
        collect_multiset(df, "text", "fingerprint") for df in result_dfs
    )
    assert broadcast_result == join_result and broadcast_result.total() == len(
        EDGE_CASE_ROWS
    )
    assert len(broadcast_result) == len({text for _, text in EDGE_CASE_ROWS})
    for text, fingerprint in broadcast_result:
        selected_terms = sorted(terms(text) & in_band or terms(text))
        first_hash = (
            xxh32_hexdigest(np.array(selected_terms, "<i8").tobytes())
            if selected_terms
            else ""
        )
        assert fingerprint.split("-")[0] == first_hash and fingerprint.count("-") == 63


def test_similarity_ignores_noise_and_decreases_with_edit_size(spark, lexicon):
    rows = []
    for seed in range(100, 140):
        words, other_words = (
            generate_prose(seed, 300).split(),
            generate_prose(seed + 50, 300).split(),
        )
        edits = [
            words[::-1] + ["TA", "unheardof"],
            *(words[n:] + other_words[:n] for n in (10, 150, 300)),
        ]
        rows += [
            (size, " ".join(words), " ".join(edit)) for size, edit in enumerate(edits)
        ]
    pairs_df = with_fingerprints(
        create_df(spark, "size int, text string, edit string", rows), lexicon
    )
    pairs_df = with_fingerprints(
        pairs_df.coalesce(2), lexicon, text="edit", output="other"
    )
    means_df = pairs_df.groupBy("size").agg(
        avg(fingerprint_similarity(col("fingerprint"), col("other")))
    )
    noise_sim, small_edit_sim, half_edit_sim, unrelated_sim = (
        mean for _, mean in collect_sorted(means_df)
    )
    assert noise_sim == 1 > small_edit_sim > 0.3 > half_edit_sim > 0.03 > unrelated_sim


def test_similarity_ignores_subsets_empty_on_both_sides(spark):
    cases = [
        ("a-b--d", "a-x--", 1 / 3),
        ("--", "--", 1),
        ("a-", "-", 0),
        ("a-", None, None),
    ]
    df = create_df(spark, "a string, b string, expected double", cases)
    for expected, actual in df.select(
        "expected", fingerprint_similarity(col("a"), col("b"))
    ).collect():
        assert actual == expected


def test_empty_lexicon_still_distinguishes_texts(spark, no_docs):
    empty_lexicon = build_lexicon(no_docs)
    docs = create_documents_df(
        spark, [(1, "one text"), (2, "Text, one!"), (3, "another")]
    )
    assert sorted(
        collect_multiset(with_fingerprints(docs, empty_lexicon), "fingerprint").values()
    ) == [1, 2]
    assert not collect_multiset(
        with_fingerprints(no_docs, empty_lexicon), "fingerprint"
    )


@pytest.fixture(scope="module")
def crowded_lexicon(spark):
    """Build a lexicon where a third of the rows are ``HOT_TEXT`` plus at most one extra word."""
    duplicates = [HOT_TEXT] * 35 + [f"{HOT_TEXT} extra{n // 2}" for n in range(40)]
    texts = [generate_prose(seed, 300) for seed in range(100, 250)] + duplicates
    return build_lexicon(create_documents_df(spark, list(enumerate(texts))))


def compute_similarities(spark, lexicon, pairs: list[tuple[str, str]]) -> list[float]:
    """Return each text pair's similarity, asserting that the broadcast and join paths agree."""
    indexed_pairs = [(index, *pair) for index, pair in enumerate(pairs)]
    pairs_df = create_df(
        spark, "doc_id bigint, text string, edit string", indexed_pairs
    ).coalesce(2)
    results = []
    for broadcast_limit in (lexicon.size, 0):
        result_df = with_fingerprints(
            pairs_df, lexicon, most_broadcast_terms=broadcast_limit
        )
        result_df = with_fingerprints(
            result_df, lexicon, "edit", "other", most_broadcast_terms=broadcast_limit
        )
        result_df = result_df.withColumn(
            "near", fingerprint_similarity(col("fingerprint"), col("other"))
        )
        results.append(
            collect_sorted(result_df, "doc_id", "fingerprint", "other", "near")
        )
    assert results[0] == results[1]
    return [similarity for *_, similarity in results[0]]


def test_heavily_duplicated_text_still_matches_near_duplicates(spark, crowded_lexicon):
    near_dup = f"{HOT_TEXT} extra0"
    first_half = " ".join(HOT_TEXT.split()[:150])
    pairs = [
        (HOT_TEXT, near_dup),
        (near_dup, f"{near_dup} unheardof"),
        (near_dup, f"{generate_prose(8, lang='bb')} extra0"),
    ]
    pairs += [
        (HOT_TEXT, f"{first_half} {generate_prose(seed, 150)}")
        for seed in range(100, 140)
    ]
    near_dup_sim, noise_sim, unrelated_sim, *half_edit_sims = compute_similarities(
        spark, crowded_lexicon, pairs
    )
    assert noise_sim == 1 > near_dup_sim > 0.5 and unrelated_sim < 0.03
    assert (
        np.mean(half_edit_sims) > 0.03 and np.mean(np.array(half_edit_sims) > 0) > 0.85
    )


def test_rare_term_texts_sharing_one_lexicon_term_are_dissimilar(
    spark, crowded_lexicon
):
    first, second = (f"{generate_prose(8, lang=lang)} extra0" for lang in ("bb", "cc"))
    assert compute_similarities(spark, crowded_lexicon, [(first, second)])[0] < 0.03


def test_similarity_stays_high_after_adding_one_word(spark, crowded_lexicon):
    extra_words = [
        word for seed in range(100, 103) for word in generate_prose(seed, 300).split()
    ]
    extended_texts = [
        " ".join([HOT_TEXT, *extra_words[:n]]) for n in range(len(extra_words))
    ]
    assert (
        min(
            compute_similarities(spark, crowded_lexicon, list(pairwise(extended_texts)))
        )
        > 0.5
    )
