"""A scalable split-block Bloom filter, stored as one table row per block and period.

The filter is built by an aggregation and probed by a join, so it never has to fit on one machine.
When it reaches capacity, a larger *generation* is added, and a value tests positive if it matches
any generation. Each generation is identified by its number of ``blocks``.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    col,
    explode,
    get,
    isnull,
    lead,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from shoptide.functions.bitmaps import slot_bit_mask

# One eight-word block per 24 values gives a false positive rate of about 2 in 10,000.
WORD_COLUMNS = tuple(f"word_{index}" for index in range(8))
WORD_BITS = 64
VALUES_PER_BLOCK = 24
GROWTH_FACTOR = 2

BLOCK_KEYS = ["blocks", "block"]


def build_filter_blocks(
    df: DataFrame, value_col: str, period_col: str, blocks: int
) -> DataFrame:
    """Return ``(period, blocks, block, words)`` with the bits set per period in one generation."""
    with_generation = df.withColumn("blocks", lit(blocks).cast("long"))
    word_aggs = (
        bit_or(mask).alias(word) for word, mask in _word_masks(value_col).items()
    )
    return with_generation.groupBy(
        period_col, "blocks", _block_index(value_col).alias("block")
    ).agg(*word_aggs)


def select_generation(filter_df: DataFrame, new_value_count: int) -> int:
    """Return the latest generation if it can fit ``new_value_count`` more values, else a larger one.

    A generation's cardinality is estimated from the fraction of its bits that are set.
    """
    bit_counts = filter_df.groupBy(*BLOCK_KEYS).agg(
        bit_count(bit_or(WORD_COLUMNS[0])).alias("bits")
    )
    blocks, set_bits = max(
        bit_counts.groupBy("blocks").sum("bits").collect(), default=(0, 0)
    )
    estimated_count = (
        -WORD_BITS * blocks * math.log1p(-set_bits / (WORD_BITS * blocks + 1))
    )
    if estimated_count + new_value_count < blocks * VALUES_PER_BLOCK:
        return blocks
    return GROWTH_FACTOR * max(blocks, new_value_count // VALUES_PER_BLOCK + 1)


def accumulate_filter(
    filter_df: DataFrame, period_col: str, periods: Column
) -> DataFrame:
    """Return the cumulative filter state at the end of each period in the ``periods`` array."""
    window = Window.partitionBy(*BLOCK_KEYS).orderBy(period_col)
    words = (bit_or(word).over(window).alias(word) for word in WORD_COLUMNS)
    changes = filter_df.select(
        period_col, *BLOCK_KEYS, *words, lead(period_col).over(window).alias("until")
    )
    effective_periods = F.filter(
        periods,
        lambda period: (period >= col(period_col))
        & (isnull("until") | (period < col("until"))),
    )
    return changes.withColumn(period_col, explode(effective_periods)).drop("until")


def seen_before(
    df: DataFrame,
    value_col: str,
    period_col: str,
    filter_df: DataFrame,
    periods: Column,
) -> DataFrame:
    """Add ``seen_before`` by probing the previous period's filter. Input rows must be distinct."""
    generations = [
        blocks for (blocks,) in filter_df.select("blocks").distinct().collect()
    ]
    next_period = get(periods, array_position(periods, col(period_col)).cast("int"))
    all_bits_set = reduce(
        and_,
        (
            col(word).bitwiseAND(mask) != 0
            for word, mask in _word_masks(value_col).items()
        ),
    )
    return (
        df.withColumn("blocks", explode(lit(generations).cast("array<long>")))
        .withColumn("block", _block_index(value_col))
        .join(
            filter_df.withColumn(period_col, next_period),
            [period_col, *BLOCK_KEYS],
            "left",
        )
        .groupBy(*df.columns)
        .agg(F.max(all_bits_set.eqNullSafe(True)).alias("seen_before"))
    )


def _block_index(value_col: str) -> Column:
    return pmod(xxhash64(value_col), "blocks")


def _word_masks(value_col: str) -> dict[str, Column]:
    value_hash = xxhash64(value_col, lit(1))
    return {
        word: slot_bit_mask(shiftright(value_hash, 6 * index))
        for index, word in enumerate(WORD_COLUMNS)
    }
