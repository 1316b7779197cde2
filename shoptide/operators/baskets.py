"""Frequent item pair mining for market basket analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shoptide.operators.skew import salted_join
from shoptide.session import materialize_with_count

ITEMS_PER_TILE = 64


def find_frequent_pairs(
    df: DataFrame, basket_cols: Sequence[str], item_col: str
) -> DataFrame:
    """Find item pairs that co-occur in at least two baskets.

    Returns ``(item_a, item_b, together, baskets_a, baskets_b, lift)``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006) and is exact for any basket size.
    Two items that co-occur twice must share a basket that is the largest for neither. Each item is
    therefore excluded from its largest basket during candidate generation, and that basket is
    checked afterwards. A single huge basket yields no candidates, and a second one yields only
    pairs that belong in the result. The remaining items are paired in tiles across many tasks.
    """
    basket_items, basket_item_count = materialize_with_count(
        df.select(
            struct(*basket_cols).alias("basket"), col(item_col).alias("item")
        ).distinct()
    )
    baskets, basket_count = materialize_with_count(
        basket_items.groupBy("basket").agg(count("*").alias("size"))
    )
    with_basket_size = salted_join(
        basket_items, baskets, ["basket"], lookup_rows=basket_count
    )
    items, item_count = materialize_with_count(
        with_basket_size.groupBy("item")
        .agg(
            count("*").alias("baskets"),
            F.max(struct("size", "basket")).alias("largest"),
        )
        .filter(col("baskets") >= 2)
    )
    prefixes = salted_join(
        with_basket_size, items, ["item"], lookup_rows=item_count
    ).filter(col("basket") != col("largest.basket"))

    pairs = _count_cooccurrences(prefixes)
    for side in "ab":
        item_stats = items.toDF(f"item_{side}", f"baskets_{side}", f"largest_{side}")
        pairs = salted_join(pairs, item_stats, [f"item_{side}"], lookup_rows=item_count)

    # Of the two items' largest baskets, only the smaller can contain both items.
    a_is_smaller = col("largest_a") < col("largest_b")
    excluded_basket_keys = {
        "basket": least("largest_a", "largest_b")["basket"],
        "item": when(a_is_smaller, col("item_b")).otherwise(col("item_a")),
    }
    pairs = salted_join(
        pairs.withColumns(excluded_basket_keys),
        basket_items.withColumn("once_more", lit(1)),
        list(excluded_basket_keys),
        "left",
        lookup_rows=basket_item_count,
    )
    support_count = col("meetings") + coalesce("once_more", lit(0))
    lift = (
        support_count
        * float(basket_count)
        / (col("baskets_a").cast("double") * col("baskets_b"))
    )
    return pairs.filter(support_count >= 2).select(
        "item_a",
        "item_b",
        support_count.alias("together"),
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def _count_cooccurrences(basket_items: DataFrame) -> DataFrame:
    """Count the baskets containing each item pair, returning ``(item_a, item_b, meetings)``."""
    num_tiles = ceil(col("size") / ITEMS_PER_TILE)
    item_tile = pmod(xxhash64("item"), num_tiles)
    all_tiles = explode(sequence(lit(0), num_tiles - 1))
    left = basket_items.select(
        "basket", item_tile.alias("tile"), col("item").alias("item_a")
    )
    right = basket_items.select(
        "basket", all_tiles.alias("tile"), col("item").alias("item_b")
    )
    return (
        left.join(right, ["basket", "tile"])
        .filter(col("item_a") < col("item_b"))
        .groupBy("item_a", "item_b")
        .agg(count("*").alias("meetings"))
    )
