"""Tests for SimHash clustering, Hamming distance search and probe planning."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoptide.llm import pigeonhole
from shoptide.llm.hamming import find_hamming_edges
from shoptide.llm.pigeonhole import (
    allocate_thresholds,
    bit_mask,
    partition_count,
    plan_probes,
)
from shoptide.llm.queries import simhash_components
from shoptide.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    collect_multiset,
    build_document_rows,
    physical_plan,
    generate_prose,
)
from tests.support import create_df, write_parquet


def reference_simhash(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_connected_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_by_brute_force(fingerprints, max_distance: int) -> dict[int, frozenset]:
    edges = (
        pair
        for pair in product(fingerprints, repeat=2)
        if reference_hamming_distance(*pair) <= max_distance
    )
    return reference_connected_components(fingerprints, edges)


def generate_clustered_fingerprints() -> set[int]:
    """Generate near-duplicate chains, a dense cluster and unrelated values with equal upper 32 bits."""
    rng, fingerprints = random.Random(0), set()
    for _ in range(40):
        fingerprint = rng.getrandbits(64) - 2**63
        for _ in range(8):
            fingerprint ^= bit_mask(rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(fingerprint)
    fingerprints |= {
        fingerprint ^ bit_mask(rng.sample(range(0, 64, 3), 4)) for _ in range(200)
    }
    same_prefix = [rng.getrandbits(32) for _ in range(300)]
    return fingerprints | {
        *same_prefix,
        *(fp ^ bit_mask(rng.sample(range(64), 2)) for fp in same_prefix),
    }


def table(spark, fingerprints):
    return create_df(
        spark, "fingerprint bigint", [(fp,) for fp in fingerprints]
    ).coalesce(2)


def test_simhash_components_match_brute_force(spark, tmp_path):
    base_words = generate_prose(7, 900).split(" ")
    truncated_rows = [
        (100 + offset, " ".join(base_words[offset:])) for offset in range(0, 90, 3)
    ]
    rows = EDGE_CASE_ROWS + truncated_rows
    write_parquet(
        tmp_path / "documents.parquet", DOCUMENT_SCHEMA, build_document_rows(rows)
    )
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = cluster_by_brute_force({fp for _, fp in doc_fingerprints}, 2)
    assert max(map(len, components.values())) > 3

    def get_min_doc_id(fingerprint: int) -> int | None:
        return min(
            (
                i
                for i, fp in doc_fingerprints
                if fp in components[fingerprint] and i is not None
            ),
            default=None,
        )

    expected = Counter(
        (doc_id, f"{fp:016x}", get_min_doc_id(fp)) for doc_id, fp in doc_fingerprints
    )
    assert collect_multiset(simhash_components(spark, str(tmp_path)), "*") == expected


@pytest.mark.parametrize(
    "distance, partitions, bucket_rows",
    [(2, 3, 128), (2, 2, 10_000), (1, 2, 1), (3, 3, 400)],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, distance, partitions, bucket_rows
):
    monkeypatch.setattr(pigeonhole, "partition_count", lambda *_: partitions)
    fingerprints = generate_clustered_fingerprints()
    edges = find_hamming_edges(
        table(spark, fingerprints), len(fingerprints), distance, bucket_rows
    ).collect()
    assert all(0 < reference_hamming_distance(a, b) <= distance for a, b in edges)
    assert reference_connected_components(
        fingerprints, edges
    ) == cluster_by_brute_force(fingerprints, distance)


def test_correlated_bits_share_a_partition_that_common_values_skip(spark):
    rng = random.Random(0)
    correlated_bits = range(0, 64, 3)
    samples = (rng.getrandbits(64) - 2**63 for _ in range(3000))
    fingerprints = [
        fp | bit_mask(correlated_bits) if fp & 1 else fp & ~bit_mask(correlated_bits)
        for fp in samples
    ]
    plan = plan_probes(table(spark, fingerprints), len(fingerprints), distance=2)
    assert set(plan.partitions[0].bits) == set(correlated_bits)
    common, rare = plan.thresholds(
        np.array([fingerprints[0], fingerprints[0] ^ bit_mask(correlated_bits[::2])])
    )
    assert common[0] == -1 and sorted(common) == [-1, 0, 1]
    assert list(rare) == [0, 0, 0]


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(0).random((50, 4, 5)).cumsum(axis=2)
    valid_allocations = [
        np.array(t) for t in product(range(-1, 4), repeat=4) if sum(t) == 3 - 4 + 1
    ]
    for row_costs, allocation in zip(costs, allocate_thresholds(costs)):
        assert list(allocation) == list(
            min(valid_allocations, key=lambda t: row_costs[range(4), t + 1].sum())
        )


def test_large_corpus_uses_fewer_bit_partitions():
    assert [partition_count(size, 2) for size in (10**5, 10**10)] == [3, 2]


def test_drop_near_duplicates_keeps_one_row_per_component(
    odd_docs, no_docs, as_if_huge
):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected_ids = [1, 4, 5, 6, 7, 8, 9, 11, 11, None, None, -(2**63)]
    assert collect_multiset(deduplicated_df, "doc_id", "row") == Counter(
        (doc_id, "theirs") for doc_id in expected_ids
    )
    assert not collect_multiset(drop_near_duplicates(no_docs), "doc_id")


def test_duplicate_rows_are_partially_deduplicated_before_shuffle(
    spark, tmp_path, as_if_huge, capsys
):
    rows = build_document_rows([(1, generate_prose(1))] * 50 + [(2, generate_prose(2))])
    docs_df = spark.read.parquet(
        write_parquet(tmp_path / "docs.parquet", DOCUMENT_SCHEMA, rows)
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    plan = physical_plan(deduplicated_df, capsys)
    pre_dedup_plan = plan[plan.index("1, Partial") :].partition("FileScan")[0]
    assert "Exchange" not in pre_dedup_plan
    assert collect_multiset(deduplicated_df, "doc_id") == Counter([(1,), (2,)])
