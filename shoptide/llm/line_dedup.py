"""Deduplicates lines across documents in batches, keeping them in the earliest document.

A line's key is its trimmed, ASCII-lowercased text. Keys are compared by 128-bit hash, so no text is
stored in the sorted runs. A hot key, such as a line shared by a third of the corpus, is aggregated
to one row per task before the shuffle, and all later steps are keyed by document.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    posexplode_outer,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptide.llm.documents import (
    WHITESPACE,
    ascii_lower,
    evaluate_once,
    split_lines,
    pack_columns,
    row_key,
    unpack_columns,
    text_or_empty,
)
from shoptide.llm.sorted_runs import HASH_COLUMNS, SortedRunStore
from shoptide.operators.ranges import compute_range_bounds, range_index
from shoptide.operators.rows import union
from shoptide.session import materialize, temporary_folder

MIN_KEY_CHARS = 10


def dedup_lines(
    docs: DataFrame, min_chars: int = MIN_KEY_CHARS, batches: int = 4
) -> DataFrame:
    """Deduplicate lines, keeping each key only in the lowest ``doc_id`` that has it (its owner).

    Replaces ``text`` with the remaining lines and adds ``n_lines`` (the original count) and
    ``n_dropped``. The owner keeps every occurrence of a key, and keys shorter than ``min_chars``
    code points are never dropped. Null or empty text counts as one empty line. Rows with the same
    id count as one document, as do all rows with a null id, which sort last. The row count is
    preserved, so empty input gives empty output. Other columns pass through, but existing
    ``n_lines`` and ``n_dropped`` columns are overwritten.

    The corpus is split into ``batches`` id ranges and added to a new sorted run store. The number
    of batches does not affect the result, and texts are always read twice and shuffled once. The
    runs are deleted before that shuffle; only the positions to drop remain in the shared folder.
    """
    spark = docs.sparkSession
    bounds = compute_range_bounds(docs, "doc_id", batches)
    hashed_lines = _hash_lines(docs, min_chars).withColumn(
        "batch", range_index("doc_id", bounds)
    )
    with temporary_folder(spark, "line-runs") as temp_dir:
        hashed_lines.write.partitionBy("batch").parquet(f"{temp_dir}/lines")
        lines = spark.read.schema(hashed_lines.schema).parquet(f"{temp_dir}/lines")
        run_store = SortedRunStore(spark, temp_dir)
        batch_owners = [
            run_store.add(
                str(batch_id),
                _assign_line_owners(lines.filter(col("batch") == batch_id)),
            )
            for batch_id in range(max(len(bounds), 1))
        ]
        duplicate_positions = materialize(
            _find_duplicate_positions(lines, union(batch_owners))
        )
    return _drop_duplicate_lines(docs, duplicate_positions)


def dedup_batch(
    docs: DataFrame,
    run_store: SortedRunStore,
    batch_id: str,
    min_chars: int = MIN_KEY_CHARS,
) -> DataFrame:
    """Deduplicate one incremental batch like ``dedup_lines``, using the state in ``run_store``.

    Keys seen in earlier batches are dropped regardless of id, without rereading earlier texts.
    """
    lines = _hash_lines(docs, min_chars)
    return _drop_duplicate_lines(
        docs,
        _find_duplicate_positions(
            lines, run_store.add(batch_id, _assign_line_owners(lines))
        ),
    )


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``(doc_id, text_hash, position, high, low)`` for each line with a long enough key."""
    keys = transform(
        split_lines(text_or_empty()),
        lambda line: evaluate_once(btrim(line, lit(WHITESPACE)), ascii_lower),
    )
    return (
        docs.select(row_key().alias("row"), keys.alias("keys"))
        .select("row", posexplode_outer("keys").alias("position", "key"))
        .filter(length("key") >= min_chars)
        .select(
            "row.*",
            "position",
            xxhash64("key").alias("high"),
            xxhash64(lit("low"), "key").alias("low"),
        )
    )


def _assign_line_owners(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*HASH_COLUMNS).agg(F.min("doc_id").cast("long").alias("owner"))


def _find_duplicate_positions(lines: DataFrame, owners: DataFrame) -> DataFrame:
    """Return ``(row, lost)``, where ``lost`` holds the positions of lines the row does not own."""
    join_key = struct(*HASH_COLUMNS, col("doc_id").cast("long").alias("owner"))
    return (
        lines.withColumn("claim", join_key)
        .join(
            owners.select(struct(*HASH_COLUMNS, "owner").alias("claim")),
            "claim",
            "left_anti",
        )
        .groupBy(struct("doc_id", "text_hash").alias("row"))
        .agg(collect_set("position").alias("lost"))
    )


def _drop_duplicate_lines(docs: DataFrame, duplicate_positions: DataFrame) -> DataFrame:
    joined = pack_columns(docs, row=row_key()).join(duplicate_positions, "row", "left")
    text = text_or_empty("document.text")

    def join_remaining_lines(all_lines):
        positions = array_except(sequence(lit(0), size(all_lines) - 1), "lost")
        return array_join(transform(positions, lambda pos: all_lines[pos]), "\n")

    return unpack_columns(
        joined,
        text=when(col("lost").isNull(), text).otherwise(
            evaluate_once(split_lines(text), join_remaining_lines)
        ),
        n_lines=size(split_lines(text)).cast("long"),
        n_dropped=coalesce(array_size("lost"), lit(0)).cast("long"),
    )
