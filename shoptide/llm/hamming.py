"""Link 64-bit fingerprints by Hamming distance, avoiding all-pairs comparison in large buckets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, explode, lit, when

from shoptide.llm.pigeonhole import (
    FINGERPRINT_BITS,
    ProbePlan,
    bit_mask,
    build_flip_masks,
    plan_probes,
)
from shoptide.operators.skew import salted_join
from shoptide.session import materialize

BUCKET_KEYS = ["part", "key"]
BUCKET_ENTRY_SCHEMA = (
    "part bigint, key bigint, fingerprint bigint, resides boolean, probes boolean"
)


def find_hamming_edges(
    fingerprints: DataFrame,
    num_fingerprints: int,
    max_distance: int,
    max_bucket_rows: int = 128,
) -> DataFrame:
    """Return edges ``(a, b)`` within ``max_distance`` that give the same components as all such pairs.

    ``fingerprints`` has ``num_fingerprints`` distinct ``fingerprint`` values. Each is indexed in
    one bucket per bit partition and probes the buckets within its thresholds. In buckets of up to
    ``max_bucket_rows`` rows, probes are verified against the indexed fingerprints. A large cluster
    of near-duplicates produces oversized buckets at any threshold, so its members are linked
    through midpoints instead. This is also exact, and its cost per member does not depend on the
    cluster size.
    """
    fingerprints = fingerprints.select("fingerprint")
    plan = plan_probes(fingerprints, max(num_fingerprints, 1), max_distance)
    entries = materialize(
        fingerprints.mapInArrow(
            lambda batches: _assign_buckets(plan, batches), BUCKET_ENTRY_SCHEMA
        )
    )
    candidate_buckets = (
        entries.groupBy(*BUCKET_KEYS)
        .agg(
            count("*").alias("visitors"),
            (F.max("resides") & F.max("probes")).alias("meet"),
        )
        .filter("meet AND visitors > 1")
        .select(*BUCKET_KEYS, (col("visitors") > max_bucket_rows).alias("crowded"))
    )
    candidates = materialize(salted_join(entries, candidate_buckets, BUCKET_KEYS))
    skewed = candidates.filter("crowded").select("fingerprint").distinct()
    return _verify_candidates(candidates.filter("NOT crowded"), max_distance).union(
        _link_via_midpoints(skewed, max_distance)
    )


def _assign_buckets(
    plan: ProbePlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row for each bucket that a fingerprint is indexed in, probes, or both."""
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for part, thresholds in enumerate(plan.thresholds(fingerprints).T):
            bits = plan.partitions[part].bits
            for threshold in np.unique(thresholds):
                selected = fingerprints[thresholds == threshold]
                flip_masks = build_flip_masks(bits, max(threshold, 0))
                repeated = np.repeat(selected, len(flip_masks))
                tiled_masks = np.tile(flip_masks, len(selected))
                yield pa.record_batch(
                    {
                        "part": np.full(len(repeated), part),
                        "key": (repeated & bit_mask(bits)) ^ tiled_masks,
                        "fingerprint": repeated,
                        "resides": tiled_masks == 0,
                        "probes": np.full(len(repeated), threshold >= 0),
                    }
                )


def _verify_candidates(entries: DataFrame, max_distance: int) -> DataFrame:
    """Return the candidate pairs within ``max_distance``.

    Every fingerprint finds all its neighbors, so only pairs with ``a < b`` are needed.
    """
    a, b = col("a"), col("b")
    probes = entries.filter("probes").select(
        *BUCKET_KEYS, col("fingerprint").alias("a")
    )
    indexed = entries.filter("resides").select(
        *BUCKET_KEYS, col("fingerprint").alias("b")
    )
    is_match = (a < b) & (bit_count(a.bitwiseXOR(b)) <= max_distance)
    return probes.join(indexed, BUCKET_KEYS).filter(is_match).select(a, b)


def _link_via_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a midpoint in Hamming space.

    Two values are within ``max_distance`` if and only if some midpoint is within half that distance
    of both. For an odd distance, one radius is rounded up and the other down. All values around a
    midpoint are linked to the minimum value within the smaller radius. The group size per midpoint
    is bounded by the volume of the Hamming ball.
    """
    fingerprint = col("fingerprint")
    flip_mask = col("change")
    flip_masks = lit(
        build_flip_masks(range(FINGERPRINT_BITS), max_distance - max_distance // 2)
    )
    hub = F.min(when(bit_count(flip_mask) <= max_distance // 2, fingerprint))
    return (
        fingerprints.select(fingerprint, explode(flip_masks).alias("change"))
        .select(
            fingerprint.alias("a"),
            hub.over(Window.partitionBy(fingerprint.bitwiseXOR(flip_mask))).alias("b"),
        )
        .filter(col("a") != col("b"))
    )
