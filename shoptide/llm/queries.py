"""Queries that run each corpus operator on the ``documents`` table with production settings.

Text and token arrays are returned as digests to keep the results small and easy to compare.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from shoptide.llm.byte_bpe import decode_tokens, encode_texts
from shoptide.llm.documents import text_or_empty, split_words
from shoptide.llm.language_id import fit_language_model
from shoptide.llm.licenses import scan_licenses
from shoptide.llm.line_dedup import dedup_lines
from shoptide.llm.mixing import TargetMarginal, lexical_topic, mix_to_targets
from shoptide.llm.quality_classifier import QualityModel, fit_on_labels
from shoptide.llm.quality_rules import apply_quality_rules
from shoptide.llm.simhash import find_near_duplicate_groups
from shoptide.llm.tasks import tokenizer_file
from shoptide.llm.token_counts import count_tokens
from shoptide.session import materialize
from shoptide.sources.readers import table_path

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels for evaluation."""
    docs = read_documents(spark, data_dir)
    scored_df = train_quality_model(docs, data_dir).score(docs)
    return scored_df.select(
        "doc_id", _in_fold(0, 5).alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that also occur in a document with a smaller id, and hash the remaining text."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses that each document mentions or quotes."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.first_word").alias("first_word"),
        array_max("phrases.first_word").alias("last_word"),
        array_join(sort_array(array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents for evaluation."""
    docs = read_documents(spark, data_dir).withColumn("held_out", _in_fold(1, 3))
    model = fit_language_model(docs.filter(~col("held_out")))
    return model.predict(docs).select("doc_id", "held_out", "lang_pred", "score")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in the best unigram segmentation of each document."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), tokenizer_file(PIECE_MODEL)
    )
    return counts_df.select("doc_id", "n_tokens")


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def bpe_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, and hash both the token ids and the decoded text."""
    ranks_path = tokenizer_file(BPE_RANKS)
    ids_csv = concat_ws(",", col("token_ids").cast("array<string>"))
    return decode_tokens(
        encode_texts(read_documents(spark, data_dir), ranks_path), ranks_path
    ).select(
        "doc_id",
        "n_tokens",
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def mixed_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the corpus by word count, rebalancing sources, languages and topics."""
    tokenized_df = read_documents(spark, data_dir).withColumn(
        "words", split_words(text_or_empty())
    )
    profiles_df = tokenized_df.select(
        "doc_id",
        "source",
        "lang",
        lexical_topic(col("words")).alias("topic"),
        size("words").cast("long").alias("n_tokens"),
    )
    marginals = {
        name: TargetMarginal(col(name)) for name in ("source", "lang", "topic")
    }
    return mix_to_targets(materialize(profiles_df), col("n_tokens"), marginals)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules and return each document's metrics and pass/fail flags."""
    return apply_quality_rules(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on ``docs`` and the ``labels`` table, excluding the held-out fold."""
    labels_df = docs.sparkSession.read.parquet(table_path(data_dir, "labels"))
    return fit_on_labels(docs, labels_df.filter(~_in_fold(0, 5)))


def sql(name: str) -> str:
    """Read the DuckDB statement from ``<name>.sql`` in this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` modulo ``n_folds`` is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
