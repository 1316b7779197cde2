"""I-Match fingerprints, with the randomized lexicons of Kolcz, Chowdhury and Alspector (2004).

The lexicon contains the terms that are neither common nor rare. A fingerprint has one digest for
each of several random lexicon subsets: the hash of the text's sorted, distinct terms in that
subset. The first subset is the whole lexicon, and the rest shrink geometrically. An edit changes
only the digests of subsets containing an edited term, so similarity degrades gradually at any text
length.

A few lexicon terms are not enough to represent a text, and a heavily duplicated text has none
because its duplicates make all its terms common. Such texts fall back to also using the common
terms (I-Match's secondary lexicon) and, if there are still too few, the rare terms.

Terms are lowercased runs of letters, marks and digits, represented by their 64-bit hashes.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)
from xxhash import xxh32_hexdigest

from shoptide.llm.documents import (
    evaluate_once,
    pack_columns,
    row_key,
    unpack_columns,
    text_or_empty,
)
from shoptide.llm.tasks import map_values, map_values_with_setup
from shoptide.operators.skew import salted_join
from shoptide.session import materialize_with_count

# Terms with a document frequency between 1 in 10,000 and 1 in 10.
IDF_BAND = (math.log(10), math.log(10_000))

MAX_BROADCAST_TERMS = 4_000_000
SEPARATOR = "-"

# Term tiers, in fallback order.
IN_BAND, COMMON, RARE = range(3)


@dataclass(frozen=True)
class Lexicon:
    """A table of ``size`` hashed, non-rare terms, with columns ``term`` and ``tier``."""

    entries: DataFrame
    size: int

    @property
    def terms(self) -> DataFrame:
        """The terms within the IDF band."""
        return self.entries.filter(col("tier") == IN_BAND).select("term")

    @cached_property
    def broadcast(self) -> Broadcast:
        """A broadcast of the sorted terms and their tiers, ending with a max-int64 sentinel."""
        entries = self.entries.toArrow().sort_by("term")
        terms = np.append(entries["term"], np.iinfo(np.int64).max)
        tiers = np.append(entries["tier"], np.int8(RARE))
        return self.entries.sparkSession.sparkContext.broadcast((terms, tiers))


@dataclass(frozen=True)
class LexiconSubsets:
    """``count`` random lexicon subsets, with sampling fractions from 1 down to ``least_share``.

    A subset includes a text's common terms if in-band terms are too small a fraction of the two
    tiers combined, and all its terms if those two tiers are too small a fraction of the total. The
    coverage threshold is about half. Each subset has its own threshold within ``least_cover``, so
    that a small edit cannot trigger the fallback for all digests at once.
    """

    count: int = 64
    least_share: float = 1 / 1024
    seed: int = 0
    least_cover: tuple[float, float] = (0.4, 0.6)

    def signer(self):
        """Return a function that computes a fingerprint from a text's sorted terms and their tiers."""
        # Multiply-shift hashing: a term is in a subset if the high 32 bits of its product with the
        # subset's odd multiplier are below the subset's limit.
        multipliers = np.random.PCG64(self.seed).random_raw(self.count)[
            :, None
        ] | np.uint64(1)
        limits = (np.geomspace(1, self.least_share, self.count) * 2**32).astype(
            np.uint64
        )[:, None]
        min_coverage = np.linspace(*self.least_cover, self.count)

        def compute_fingerprint(terms: np.ndarray, tiers: np.ndarray) -> str:
            num_in_band, num_common, _ = np.bincount(tiers, minlength=RARE + 1).tolist()
            max_tier = np.where(
                num_in_band < min_coverage * (num_in_band + num_common), COMMON, IN_BAND
            )
            max_tier[
                (num_in_band + num_common < min_coverage * len(terms))
                | (num_in_band == 0)
            ] = RARE
            is_eligible = tiers <= max_tier.max()
            terms = terms[is_eligible].astype("<u8")
            tiers = tiers[is_eligible]
            subset_idx, term_idx = np.nonzero(
                (multipliers * terms) >> np.uint64(32) < limits
            )
            is_included = tiers[term_idx] <= max_tier[subset_idx]
            subset_idx = subset_idx[is_included]
            term_idx = term_idx[is_included]
            term_bytes = terms[term_idx].tobytes()
            offsets = (
                np.searchsorted(subset_idx, np.arange(self.count + 1)) * terms.itemsize
            )
            parts = (term_bytes[start:end] for start, end in pairwise(offsets.tolist()))
            return SEPARATOR.join(
                [xxh32_hexdigest(part) if part else "" for part in parts]
            )

        return compute_fingerprint


def build_lexicon(
    docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, min_documents: int = 2
) -> Lexicon:
    """Build a lexicon of terms found in at least ``min_documents`` rows with an IDF in ``idf_band``.

    IDF is ``ln(total rows / rows containing the term)``. Terms that are too common for the band are
    kept as a second tier. Every row is counted, including duplicates. Regardless of corpus size,
    the combined size of both tiers is at most the mean number of distinct terms per document times
    ``exp`` of the band's upper bound.
    """
    idf = log(lit(docs.count()) / col("count"))
    frequencies = (
        docs.select(explode(_term_hashes("text")).alias("term")).groupBy("term").count()
    )
    lexicon_terms = frequencies.filter(
        (col("count") >= min_documents) & (idf <= idf_band[1])
    )
    tier = when(idf < idf_band[0], COMMON).otherwise(IN_BAND).cast("tinyint")
    return Lexicon(
        *materialize_with_count(lexicon_terms.select("term", tier.alias("tier")))
    )


def with_fingerprints(
    docs: DataFrame,
    lexicon: Lexicon,
    text: str = "text",
    output: str = "fingerprint",
    subsets: LexiconSubsets = LexiconSubsets(),
    most_broadcast_terms: int = MAX_BROADCAST_TERMS,
) -> DataFrame:
    """Add an ``output`` column with the fingerprint of ``text``, as dash-separated digests.

    A subset containing none of the text's terms has an empty digest. To avoid false matches, a text
    with few in-band terms also uses other tiers (see :class:`LexiconSubsets`), and a text with none
    uses all its terms. Null or empty text has only empty digests. Identical texts have identical
    fingerprints, regardless of their IDs. An existing ``output`` column is replaced, and empty
    input produces an empty result.

    A lexicon of up to ``most_broadcast_terms`` terms is broadcast, and a larger one is joined
    instead, with the same result.
    """
    compute_fingerprint = subsets.signer()
    if lexicon.size > most_broadcast_terms:

        def compute_from_join(term_arrays: np.ndarray) -> str:
            terms, *terms_by_tier = term_arrays
            tier_masks = [np.isin(terms, tier_terms) for tier_terms in terms_by_tier]
            return compute_fingerprint(
                terms, np.select(tier_masks, [IN_BAND, COMMON], RARE)
            )

        joined = pack_columns(docs, row=row_key(text)).join(
            _join_lexicon(docs, lexicon, text), "row", "left"
        )
        tier_columns = (coalesce(name, array()) for name in ("in_band", "common"))
        term_arrays = array(_term_hashes(f"document.{text}"), *tier_columns)
        return unpack_columns(
            joined, **{output: map_values(term_arrays, compute_from_join, "string")}
        )

    broadcast_lexicon = lexicon.broadcast

    def setup():
        lexicon_terms, tiers = broadcast_lexicon.value

        def compute_from_broadcast(terms: np.ndarray) -> str:
            idx = np.searchsorted(lexicon_terms, terms)
            return compute_fingerprint(
                terms, np.where(lexicon_terms[idx] == terms, tiers[idx], RARE)
            )

        return compute_from_broadcast

    return docs.withColumn(
        output, map_values_with_setup(_term_hashes(text), setup, "string")
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching digests, ignoring subsets that are empty in both fingerprints.

    Identical fingerprints score 1, even if neither text has any terms. Null input returns null.
    """
    digest_matches = zip_with(
        split(left, SEPARATOR),
        split(right, SEPARATOR),
        lambda a, b: when(a != b, False).when(a != "", True),
    )

    def compute_match_ratio(matches: Column) -> Column:
        return try_divide(array_size(array_remove(matches, False)), array_size(matches))

    return when(left == right, 1.0).otherwise(
        evaluate_once(array_compact(digest_matches), compute_match_ratio)
    )


def _term_hashes(text: str) -> Column:
    """Return the sorted, distinct hashes of a text's terms."""
    words = regexp_extract_all(
        lower(text_or_empty(text)), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )
    return sort_array(array_distinct(transform(words, lambda word: xxhash64(word))))


def _join_lexicon(docs: DataFrame, lexicon: Lexicon, text: str) -> DataFrame:
    """Collect each row's lexicon terms as ``(row, in_band, common)``, omitting rows with none."""
    terms = docs.select(row_key(text).alias("row"), _term_hashes(text).alias("terms"))
    terms = terms.select("row", explode_outer("terms").alias("term"))
    matched_terms = salted_join(terms, lexicon.entries, ["term"])
    return matched_terms.groupBy("row").agg(
        collect_set(when(col("tier") == IN_BAND, col("term"))).alias("in_band"),
        collect_set(when(col("tier") == COMMON, col("term"))).alias("common"),
    )
