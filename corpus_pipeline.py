"""Pipeline that turns raw documents into a tokenised training corpus.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of stored tables. All
stages except the last return only ``DOCUMENT_COLUMNS``. Null text is treated as an empty string,
and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from shoptide.llm.byte_bpe import encode_and_decode
from shoptide.llm.documents import row_key, text_or_empty, split_words
from shoptide.llm.line_dedup import dedup_lines
from shoptide.llm.mixing import TargetMarginal, lexical_topic, mix_to_targets
from shoptide.llm.queries import BPE_RANKS, read_documents, train_quality_model
from shoptide.llm.simhash import drop_near_duplicates
from shoptide.llm.tasks import text_bytes, tokenizer_file
from shoptide.session import materialize_result, release_materialized

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents rejected by the quality classifier, including those with no words.

    The prediction depends only on the text, so duplicate rows are all kept or all dropped.
    """
    scored = train_quality_model(docs, sf_dir).score(docs.select(DOCUMENT_COLUMNS))
    return scored.filter(col("predicted") == 1).select(DOCUMENT_COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate longer lines across documents and recompute ``n_chars``.

    Each such line is kept only in the lowest-id document that contains it. No rows are dropped,
    even if all their lines are removed. Rows with the same id keep the same lines.
    """
    deduplicated = dedup_lines(docs.select(DOCUMENT_COLUMNS))
    return deduplicated.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) in each SimHash near-duplicate group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half the total word count, rebalancing sources, languages and topics.

    A null source or language is its own category. Duplicate rows are all kept or all dropped.
    """
    words = split_words(text_or_empty())
    marginals = {
        "source": TargetMarginal(col("source")),
        "lang": TargetMarginal(col("lang")),
        "topic": TargetMarginal(lexical_topic(words)),
    }
    mixed = mix_to_targets(
        docs.select(DOCUMENT_COLUMNS), size(words), marginals, draw=row_key()
    )
    return mixed.filter("selected").select(DOCUMENT_COLUMNS)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with ``token_ids``; ``round_trip`` is true if they decode back to it."""
    round_trip = (col("decoded") == text_bytes()).alias("round_trip")
    return encode_and_decode(
        docs.select(DOCUMENT_COLUMNS), tokenizer_file(BPE_RANKS)
    ).select("doc_id", "lang", "source", "n_tokens", "token_ids", round_trip)


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the stored documents, materializing each result in the shared directory.

    Once a stage is written, its input and intermediate tables are deleted, so only the final
    result is retained.
    """
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        stage_input = docs
        docs = materialize_result(stage, spark, docs, sf_dir)
        release_materialized(stage_input)
    return docs
