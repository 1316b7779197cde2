"""Groups near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Text is scanned once. Fingerprints are deduplicated before the search, so even a text that makes up
a third of the corpus is searched for only once.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from xxhash import xxh64_digest

from shoptide.llm.documents import pack_columns, row_key, unpack_columns
from shoptide.llm.hamming import find_hamming_edges
from shoptide.llm.pigeonhole import FINGERPRINT_BITS
from shoptide.llm.tasks import map_values, text_bytes
from shoptide.operators.graphs import with_components
from shoptide.operators.ranking import top_n
from shoptide.operators.skew import salted_join
from shoptide.session import (
    materialize,
    materialize_with_count,
    materialize_result,
    release_materialized,
)

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash: the strict bitwise majority of the shingles' XXH64 hashes.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every occurrence of a shingle
    counts. Text with fewer than ``shingle_words`` words is one shingle; text with no words gives 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while digests := b"".join(islice(hashes, SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, FINGERPRINT_BITS
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, text_hash, fingerprint, group, component_id)`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` share an edge, and each connected
    component is a group. ``group`` is a representative fingerprint, and ``component_id`` is the
    group's smallest ``doc_id``, or null if all its ids are null. Null or blank text has fingerprint
    0 and is matched like any other; tied bits are 0. Duplicate rows are preserved, and rows with
    the same id are matched only by text. No other column is read. Empty input gives empty output.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"A shingle needs a word, and the distance must be 0 to {FINGERPRINT_BITS - 1}."
        )
    fingerprint = map_values(
        text_bytes(), lambda text: simhash(text, shingle_words), "bigint"
    )
    hashed_df = docs.select(row_key().alias("row"), fingerprint.alias("fingerprint"))
    hashed_df = materialize(hashed_df.select("row.*", "fingerprint"))
    distinct_df, n_fingerprints = materialize_with_count(
        hashed_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    components_df = materialize_result(
        _assign_components, distinct_df, n_fingerprints, max_distance
    )
    release_materialized(distinct_df)
    min_ids_df = components_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    groups_df = salted_join(components_df, min_ids_df, ["component"]).withColumnRenamed(
        "component", "group"
    )
    return salted_join(hashed_df, groups_df, ["fingerprint"]).select(
        *hashed_df.columns, "group", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group.

    Null ids sort last, ties are broken by text hash, and duplicate rows are kept once. All input
    columns are returned unchanged, regardless of name. Text is shuffled once, after map-side
    deduplication.
    """
    key = struct("doc_id", "text_hash")
    canonical_keys_df = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter(col("doc_id").eqNullSafe(col("component_id")))
        .groupBy("group")
        .agg(F.min(key).alias("row"))
    )
    # Deduplicate before the shuffle. Use an inner join: a semi-join would be pushed below this step.
    deduped_df = top_n(pack_columns(docs, row=row_key()), ["row"], ["row"], 1)
    return unpack_columns(deduped_df.join(canonical_keys_df, "row"))


def _assign_components(fingerprints: DataFrame, size: int, distance: int) -> DataFrame:
    return with_components(
        fingerprints, "fingerprint", find_hamming_edges(fingerprints, size, distance)
    )
