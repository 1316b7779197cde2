"""Exact containment similarity join between token sets and templates.

Applies the filters from Xiao et al., "Efficient similarity joins for near duplicate detection"
(2008), to the measure ``shared tokens / template tokens``.
"""

import math
from collections.abc import Sequence, Set

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    broadcast,
    col,
    explode,
    lit,
    posexplode,
    sort_array,
    transform,
)

PREFIX_SCHEMA = "token int, template int, wanted array<int>, needed int"


def containment_join(
    token_sets: DataFrame, templates: Sequence[Set[int]], threshold: float
) -> DataFrame:
    """Join each row to every ``template`` (an index) whose ``containment`` meets the threshold.

    ``token_sets`` has a ``tokens`` column of distinct small integers, all of which occur in
    templates. Tokens are ordered by ascending frequency in ``token_sets``. A set that shares
    ``min_overlap`` tokens with a template must contain a token from the prefix that excludes the
    last ``min_overlap - 1``, so only that prefix is indexed. The index is at most quadratic in the
    size of ``templates``, regardless of corpus size, and is broadcast to avoid shuffling the sets.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    frequency = dict(
        token_sets.select(explode("tokens").alias("t")).groupBy("t").count().collect()
    )
    vocabulary = range(
        1 + max((max(tokens, default=0) for tokens in templates), default=0)
    )
    by_frequency = sorted(
        vocabulary, key=lambda token: (frequency.get(token, 0), token)
    )
    rank = {token: position for position, token in enumerate(by_frequency)}

    prefixes = []
    for template_id, tokens in enumerate(templates):
        token_ranks = sorted(rank[token] for token in tokens)
        min_overlap = math.ceil(round(threshold * len(token_ranks), 9))
        prefixes += [
            (t, template_id, token_ranks, min_overlap)
            for t in token_ranks[: len(token_ranks) - min_overlap + 1]
        ]
    prefix_index = broadcast(
        token_sets.sparkSession.createDataFrame(prefixes, PREFIX_SCHEMA)
    )

    ranks = lit([rank[token] for token in vocabulary])
    ranked = token_sets.withColumn(
        "ranked", sort_array(transform("tokens", lambda t: ranks[t]))
    )
    size, min_overlap = F.size("ranked"), col("needed")
    length_filter = size >= min_overlap
    position_filter = size - col("position") >= min_overlap
    overlap = array_intersect("wanted", "ranked")
    # Verify each pair only at its rarest shared token to avoid duplicate matches.
    is_match = (F.size(overlap) >= min_overlap) & (array_min(overlap) == col("token"))
    return (
        ranked.select("*", posexplode("ranked").alias("position", "token"))
        .join(prefix_index, "token")
        .filter(length_filter & position_filter & is_match)
        .select(
            *token_sets.columns,
            "template",
            (F.size(overlap) / F.size("wanted")).alias("containment")
        )
    )
