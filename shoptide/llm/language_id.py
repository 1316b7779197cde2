"""Identifies languages by logistic regression on TF-IDF weighted character n-grams.

N-grams are hashed into a fixed number of buckets, which bounds the size of the model and of the
counts collected to the driver. Document frequencies cover all training documents. The weights are
fitted on a bounded sample, part of which is held out to calibrate the probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, map_from_arrays

from shoptide.llm.documents import pack_columns, uniform, unpack_columns
from shoptide.llm.ftrl import Example, FtrlOptimizer, fit_temperature, log_softmax
from shoptide.llm.tasks import map_values, text_bytes

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
BUCKET_BITS = 18
NUM_BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 1000
CALIBRATION_SHARE = 0.2

# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Classifier with ``weights[row, language]``. ``rows`` maps buckets to rows; row 0 is zero."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language as ``lang_pred`` and its probability as ``score``.

        Predictions depend only on the full text, so duplicate rows get the same result and null
        ids have no effect. Ties are broken alphabetically. Text that is null or has no letters
        gets ``und`` and 0, as does all text if the model had no training data. Existing columns
        with these names are overwritten. Empty input gives empty output.
        """
        prediction = map_values(
            text_bytes(), self._identify, "struct<lang: string, score: double>"
        )
        packed = pack_columns(docs, best=prediction)
        return unpack_columns(
            packed, lang_pred=col("best.lang"), score=col("best.score")
        )

    def logits(self, buckets: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit of each language for a sparse TF-IDF vector."""
        return values @ self.weights.take(self.rows.take(buckets), axis=0)

    def _identify(self, raw: bytes) -> tuple[str, float]:
        text = raw.decode(errors="replace")
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        buckets, counts = ngram_counts(text)
        logits = self.logits(buckets, _tf_idf(counts, self.idf.take(buckets))).astype(
            float
        )
        best_idx = logits.argmax()
        return self.languages[best_idx], np.exp(
            log_softmax(logits / self.temperature)[best_idx]
        )


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 4000,
    optimizer: FtrlOptimizer = FtrlOptimizer(),
) -> LanguageModel:
    """Fit a model to predict ``lang`` from ``text``, ignoring rows with no language or no letters.

    The weights are fitted on a stratified sample of at most ``max_examples`` documents. Each
    language gets an equal quota, so that a dominant language cannot crowd out the rare ones.
    """
    train_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    lang_counts = dict(
        train_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang holds more than {MAX_LANGUAGES} languages.")
    languages = tuple(sorted(lang_counts))
    doc_freqs = _document_frequencies(train_docs)
    idf = (1 + np.log((1 + sum(lang_counts.values())) / (1 + doc_freqs))).astype(
        np.float32
    )

    train_set, holdout_set = [], []
    for lang, split_rand, buckets, counts in _sample_documents(
        train_docs, lang_counts, max_examples
    ):
        example = Example(buckets, _tf_idf(counts, idf[buckets]), languages.index(lang))
        (holdout_set if split_rand < CALIBRATION_SHARE else train_set).append(example)
    # If all of a language's examples were held out, move them to the training set.
    train_labels = {example.label for example in train_set}
    train_set += [
        example for example in holdout_set if example.label not in train_labels
    ]
    holdout_set = [example for example in holdout_set if example.label in train_labels]

    weights = optimizer.fit(train_set, NUM_BUCKETS, len(languages))
    is_nonzero = weights.any(axis=1)
    bucket_to_row = (np.cumsum(is_nonzero) * is_nonzero).astype(np.int32)
    model = LanguageModel(
        languages, idf, bucket_to_row, np.insert(weights[is_nonzero], 0, 0, axis=0)
    )
    logits = np.array(
        [model.logits(buckets, values) for buckets, values, _ in holdout_set]
    )
    return replace(
        model, temperature=fit_temperature(logits, [e.label for e in holdout_set])
    )


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of the lowercased text's n-grams and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * HASH_FACTOR]
    for offset in range(1, MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * HASH_FACTOR)
    buckets = (np.concatenate(hashes) >> (32 - BUCKET_BITS)).view(np.int32)
    buckets, counts = np.unique(buckets, return_counts=True)
    return buckets, counts.astype(np.int32)


def _tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF values, using logarithmic term frequency."""
    values = (1 + np.log(counts, dtype=np.float32)) * idf
    return values / np.sqrt(values @ values)


def _ngram_counts_from_bytes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    return ngram_counts(raw.decode(errors="replace"))


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Count the documents that have at least one n-gram in each bucket."""
    buckets = map_values(
        text_bytes(), lambda raw: _ngram_counts_from_bytes(raw)[0], "array<int>"
    )
    counts = (
        docs.select(explode(buckets).alias("bucket"))
        .groupBy("bucket")
        .count()
        .toArrow()
    )
    return np.bincount(
        counts["bucket"].to_numpy(), counts["count"].to_numpy(), NUM_BUCKETS
    )


def _sample_documents(
    docs: DataFrame, lang_counts: dict[str, int], max_examples: int
) -> Iterator[tuple]:
    """Sample up to ``max_examples`` documents as ``(lang, draw, buckets, counts)`` tuples.

    ``draw`` is the uniform value for the train/holdout split. Identical texts get the same value.
    """
    if not lang_counts:
        return iter(())
    fractions = [
        max_examples / len(lang_counts) / count for count in lang_counts.values()
    ]
    fraction = map_from_arrays(lit(list(lang_counts)), lit(fractions))[col("lang")]
    sample_key = uniform(col("doc_id"), col("text")) / fraction
    ngrams = map_values(
        text_bytes(), _ngram_counts_from_bytes, "struct<at: array<int>, n: array<int>>"
    )
    candidates = (
        docs.filter(sample_key < 1)
        .select(sample_key.alias("turn"), "lang", "text")
        .distinct()
    )
    max_key = (
        candidates.select("turn")
        .orderBy("turn")
        .limit(max_examples)
        .agg(F.max("turn"))
        .scalar()
    )
    sample = (
        candidates.filter(col("turn") <= max_key)
        .select(
            "turn", "lang", uniform(col("text")).alias("draw"), ngrams.alias("ngrams")
        )
        .select("turn", "lang", "draw", "ngrams.*")
        .toArrow()
        .sort_by([("turn", "ascending"), ("lang", "ascending")])
    )
    return zip(*(column.to_numpy() for column in sample.drop_columns("turn").columns))
