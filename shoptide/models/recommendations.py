"""Personalised item recommendations based on user category affinity and item popularity.

The probability that a user interacts with an item is the probability of its category times the
item's share within that category. Category affinity is estimated from the user's history and
smoothed towards the global distribution by a Dirichlet prior whose strength is also learned.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from shoptide.operators.ranking import top_n
from shoptide.operators.rows import filter_not_null, union
from shoptide.operators.skew import find_hot_keys, salted_join
from shoptide.operators.timeline import Timeline
from shoptide.session import (
    materialize_with_count,
    materialize_with_metrics,
    choose_partition_count,
)

# Items are ranked by popularity per category ("shelf"). These sentinels are outside the ID range.
UNCATEGORISED = 2**32
ALL_CATEGORIES = 2**32 + 1

PRIOR_RANGE = (1.0, 30.0)
PLACES_PER_PAGE = 10_000
FRONT_PLACES = 1_000
CANDIDATES_PER_TASK = 500_000


def recommend(
    events: DataFrame, cutoff: int, top: int = 10, personal: float = 0.5
) -> DataFrame:
    """Return ``(user_id, rank, item_id, score)`` for each user's top items unseen before ``cutoff``.

    ``personal`` is the mixture weight of the user's category affinity versus global popularity.

    The results are exact without scoring every user-item pair. If a user has seen ``n`` items in a
    category, its best unseen items are among the first ``n + top``. Items in categories the user
    has never visited follow the global ranking.
    """
    history = filter_not_null(events, "user_id", "item_id").filter(
        col("epoch_s") < cutoff
    )
    interactions, interaction_count = materialize_with_count(
        history.groupBy("user_id", "item_id").agg(
            F.max("category_id").alias("category_id")
        )
    )
    items, item_count = materialize_with_count(_build_item_profiles(interactions))
    categories, metrics = materialize_with_metrics(
        items.groupBy("shelf").agg(
            (F.sum("users") / interaction_count).alias("shelf_share")
        ),
        shelves=count("shelf"),
        chance=F.sum(col("shelf_share") ** 2),
    )
    user_categories, user_category_count = materialize_with_count(
        salted_join(interactions, items, ["item_id"], lookup_rows=item_count)
        .groupBy("user_id", "shelf")
        .agg(count("*").alias("met_there"))
    )
    users, prior, user_count = _build_user_profiles(
        user_categories, metrics["chance"] or 0.0
    )

    listings = union(
        [
            salted_join(user_categories, users, ["user_id"], lookup_rows=user_count),
            users.withColumns({"shelf": lit(ALL_CATEGORIES), "met_there": col("met")}),
        ]
    ).withColumnRenamed("shelf", "listing")
    # Each seen item adds three rows: a category candidate, a global candidate and an exclusion row.
    candidate_count = 3 * interaction_count + top * (user_category_count + user_count)
    num_partitions = max(
        choose_partition_count(events.sparkSession, 1),
        math.ceil(candidate_count / CANDIDATES_PER_TASK),
    )
    item_ranks = _places(
        salted_join(items, categories, ["shelf"], lookup_rows=metrics["shelves"])
    )
    candidates = _generate_candidates(
        listings, col("met_there") + top, item_ranks, num_partitions
    )

    is_category_listing = col("listing") != ALL_CATEGORIES
    category_weight = when(
        is_category_listing, col("met_there") / col("shelf_share")
    ).otherwise(0)
    affinity = (category_weight + prior) / (col("met") + prior)
    score = col("users") / interaction_count * (personal * affinity + 1 - personal)
    scored = _select_unseen_items(
        candidates.select("user_id", "item_id", score.alias("score")),
        interactions,
        num_partitions,
    )
    ranked = top_n(scored, ["user_id"], [desc("score"), "item_id"], top)
    return ranked.select("user_id", "rank", "item_id", "score")


def _build_item_profiles(interactions: DataFrame) -> DataFrame:
    """Return ``(item_id, shelf, users)``: each item's most frequent category and its user count."""
    category = coalesce("category_id", lit(UNCATEGORISED)).alias("shelf")
    primary_category = max_by("shelf", struct("count", "shelf")).alias("shelf")
    category_counts = interactions.groupBy("item_id", category).count()
    return category_counts.groupBy("item_id").agg(
        primary_category, F.sum("count").alias("users")
    )


def _build_user_profiles(
    user_categories: DataFrame, chance: float
) -> tuple[DataFrame, float, int]:
    """Return per-user item counts ``(user_id, met)``, the prior strength and the number of users.

    The strength is estimated from how often two of a user's items share a category, compared with
    the baseline probability ``chance``.
    """
    seen_in_category = col("met_there")
    seen_total = col("met")
    users, metrics = materialize_with_metrics(
        user_categories.groupBy("user_id").agg(
            F.sum(seen_in_category).alias("met"),
            F.sum(seen_in_category * (seen_in_category - 1.0)).alias("alike"),
        ),
        users=count("user_id"),
        agreement=avg(try_divide("alike", seen_total * (seen_total - 1.0))),
    )
    agreement = metrics["agreement"] or 0.0
    min_prior, max_prior = PRIOR_RANGE
    prior = (1 - agreement) / (agreement - chance) if agreement > chance else max_prior
    return users.drop("alike"), min(max(prior, min_prior), max_prior), metrics["users"]


def _generate_candidates(
    listings: DataFrame, max_rank: Column, item_ranks: DataFrame, num_partitions: int
) -> DataFrame:
    """Join each of the ``listings`` to its items in ``item_ranks``, up to ``max_rank``.

    Most listings only need the first ``FRONT_PLACES`` ranks. That subset does not grow with the
    number of items, so it can often be broadcast when the full table cannot.
    """
    join_keys = ["listing", "place"]
    is_top_ranked = col("place") <= FRONT_PLACES
    item_ranks, row_counts = materialize_with_metrics(
        item_ranks, whole=count("place"), front=count_if(is_top_ranked)
    )
    short_listings = _explode_ranks(
        listings.filter(max_rank <= FRONT_PLACES), max_rank, num_partitions
    )
    long_listings = _explode_ranks(
        listings.filter(max_rank > FRONT_PLACES), max_rank, num_partitions
    )
    return union(
        [
            salted_join(
                short_listings,
                item_ranks.filter(is_top_ranked),
                join_keys,
                lookup_rows=row_counts["front"],
            ),
            salted_join(
                long_listings, item_ranks, join_keys, lookup_rows=row_counts["whole"]
            ),
        ]
    )


def _select_unseen_items(
    candidates: DataFrame, interactions: DataFrame, num_partitions: int
) -> DataFrame:
    """Return ``(user_id, item_id, score)`` with the highest score for each unseen candidate item.

    The partition count is explicit because Spark would size partitions by compressed bytes and put
    millions of these narrow rows in each. Only hot users are split across partitions, so the
    others can be ranked locally.
    """
    hot_keys = find_hot_keys(interactions, ["user_id"])
    return (
        union(
            [
                candidates,
                interactions.select("user_id", "item_id", lit(True).alias("is_met")),
            ]
        )
        .withColumn("part", when(hot_keys.is_hot, col("item_id")))
        .repartition(num_partitions, "user_id", "part")
        .groupBy("user_id", "part", "item_id")
        .agg(F.max("score").alias("score"), F.max("is_met").alias("is_met"))
        .filter(col("is_met").isNull())
        .select("user_id", "item_id", "score")
    )


def _explode_ranks(
    listings: DataFrame, max_rank: Column, num_partitions: int
) -> DataFrame:
    """Explode listings to one row per ``place`` up to ``max_rank``, in pages for parallelism."""
    page_start = col("page")
    page_starts = explode(sequence(lit(1), max_rank, lit(PLACES_PER_PAGE)))
    ranks = explode(
        sequence(page_start, least(max_rank, page_start + PLACES_PER_PAGE - 1))
    )
    paged = listings.withColumn("page", page_starts)
    repartitioned = paged.repartition(num_partitions, "user_id", "page")
    # Force a sort-merge join: Spark estimates one row per page and would broadcast the result.
    return repartitioned.withColumn("place", ranks).drop("page").hint("merge")


def _places(items: DataFrame) -> DataFrame:
    """Return two rows per item, with its popularity rank (``place``) in its category and globally."""
    listed = items.withColumn("listing", explode(array("shelf", lit(ALL_CATEGORIES))))
    by_popularity = Timeline.of(
        listed.withColumn("rarity", -col("users")), ["listing"], ["rarity", "item_id"]
    )
    return by_popularity.running_sum("place", lit(1)).rows.drop("rarity")
