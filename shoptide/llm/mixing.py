"""Samples a corpus to match target token proportions by source, language and topic at once.

Token counts are aggregated into cells, one per combination of categories. Iterative proportional
fitting, or raking (Deming and Stephan, 1940), then fits a weight for each cell, one marginal at a
time. Only that small table is iterated on; the documents are read twice and need no shuffle.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shoptide.llm.documents import pack_columns, uniform, unpack_columns
from shoptide.operators.rows import union
from shoptide.operators.skew import salted_join
from shoptide.session import (
    materialize_with_count,
    materialize_with_metrics,
    release_materialized,
)

TOPIC_WORD_BYTES = 6

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TargetMarginal:
    """Target distribution of tokens over the values of a ``category`` column.

    ``weights`` gives the relative weight of each category; omitted categories get zero. If it is
    not set, a category's weight is its token count to the power ``smoothing``: 1 preserves the
    corpus distribution and 0 makes it uniform. Null is treated as a regular category. The share of
    a category with no tokens is redistributed among the others.
    """

    category: Column
    weights: Mapping[object, float] | None = None
    smoothing: float = 0.7

    def __post_init__(self):
        if self.weights is not None and min(self.weights.values(), default=0) < 0:
            raise ValueError("A target weight cannot be negative.")

    def weight(self, category: Column, token_count: Column) -> Column:
        """Return the unnormalised target weight of a ``category`` with ``token_count`` tokens."""
        weight = F.pow(token_count, self.smoothing)
        if self.weights is not None:
            weight = when(lit(False), 0.0)
            for name, value in self.weights.items():
                weight = weight.when(category.eqNullSafe(name), float(value))
        return coalesce(when(token_count > 0, weight), lit(0.0))


def mix_to_targets(
    docs: DataFrame,
    token_count: Column,
    marginals: Mapping[str, TargetMarginal],
    keep_share: float = 0.5,
    draw: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add each row's sampling ``probability`` and a ``selected`` flag.

    In expectation, the sample holds ``keep_share`` of all tokens, distributed according to
    ``marginals``. Sampling is without replacement, so a category with too few tokens is selected
    in full and misses its target. A null or negative ``token_count`` counts as zero. The random
    value depends only on ``seed`` and the sampling key ``draw`` (``doc_id`` by default), so
    duplicate rows share a value, as do all rows with a null id. Existing columns with the two
    output names are overwritten. Empty input gives empty output.
    """
    cell = struct(
        *(marginal.category.alias(name) for name, marginal in marginals.items())
    )
    doc_tokens = docs.select(
        cell.alias("cell"), greatest(token_count, lit(0)).alias("tokens")
    )
    cells = doc_tokens.groupBy("cell").agg(F.sum("tokens").alias("tokens"))
    probabilities, num_cells = rake_probabilities(cells, marginals, keep_share)
    random_value = uniform(lit(seed), col("doc_id") if draw is None else draw)
    joined = salted_join(
        pack_columns(docs, cell=cell, draw=random_value),
        probabilities,
        ["cell"],
        "left",
        num_cells,
    )
    return unpack_columns(
        joined, "probability", selected=col("draw") < col("probability")
    )


def rake_probabilities(
    cells: DataFrame,
    marginals: Mapping[str, TargetMarginal],
    keep_share: float,
    tolerance: float = 1e-3,
    max_iterations: int = 50,
) -> tuple[DataFrame, int]:
    """Return ``(cell, probability)`` and the cell count, given distinct ``(cell, tokens)`` rows.

    A cell's weight is a product of one factor per marginal, and its probability is that weight
    capped at 1. Each step scales a category's weights by the ratio of target to expected tokens,
    so uncapped cells compensate for capped ones. Fitting converges when an iteration over all
    marginals shifts at most a ``tolerance`` fraction of the token budget.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("The share to keep must be above 0 and at most 1.")
    state, cell_metrics = materialize_with_metrics(
        cells.withColumn("weight", lit(float(keep_share))),
        count=count("*"),
        total=F.sum("tokens"),
    )
    budget = keep_share * (cell_metrics["total"] or 0)
    targets = {
        name: _compute_token_targets(state, name, marginal, budget)
        for name, marginal in marginals.items()
    }
    probability = least(col("weight"), lit(1.0))
    token_delta = F.sum(F.abs(probability - col("earlier")) * col("tokens"))
    for _ in range(max_iterations):
        to_release = [state]
        raked = state.withColumn("earlier", probability)
        for name in marginals:
            raked = raked.withColumn("category", _category_join_key(name))
            factors, num_factors = materialize_with_count(
                _compute_scaling_factors(raked, probability, targets[name])
            )
            raked = salted_join(raked, factors, ["category"], lookup_rows=num_factors)
            raked = raked.withColumn("weight", col("weight") * col("factor")).drop(
                "factor"
            )
            to_release.append(factors)
        state, iteration_metrics = materialize_with_metrics(raked, moved=token_delta)
        release_materialized(*to_release)
        if (iteration_metrics["moved"] or 0) <= tolerance * budget:
            break
    else:
        log.warning(
            "The margins conflict: raking had not settled after %d sweeps.",
            max_iterations,
        )
    return state.select("cell", probability.alias("probability")), cell_metrics["count"]


def lexical_topic(words: Column, num_topics: int = 8) -> Column:
    """Return a proxy topic label: the MinHash of the longer ``words``, modulo ``num_topics``.

    The more vocabulary two documents share, the more likely they are to get the same label. A
    document with no long words gets null.
    """
    hashes = transform(
        words, lambda word: when(octet_length(word) >= TOPIC_WORD_BYTES, xxhash64(word))
    )
    return pmod(array_min(hashes), lit(num_topics)).cast("int")


def _category_join_key(name: str) -> Column:
    """Wrap a cell's category for one marginal in a struct to make a null-safe join key."""
    return struct(col("cell")[name].alias("value"))


def _compute_token_targets(
    cells: DataFrame, name: str, marginal: TargetMarginal, budget: float
) -> DataFrame:
    """Split the token ``budget`` across a marginal's categories as ``(category, target)`` rows."""
    category_tokens = cells.groupBy(_category_join_key(name).alias("category")).agg(
        F.sum("tokens").alias("tokens")
    )
    weight = marginal.weight(col("category.value"), col("tokens"))
    weights, metrics = materialize_with_metrics(
        category_tokens.withColumn("weight", weight), total=F.sum("weight")
    )
    scale = budget / metrics["total"] if metrics["total"] else 0.0
    return weights.select("category", (col("weight") * scale).alias("target"))


def _compute_scaling_factors(
    cells: DataFrame, probability: Column, targets: DataFrame
) -> DataFrame:
    """Return ``(category, factor)``: target / expected tokens, or 1 if none are expected."""
    expected = cells.select("category", (probability * col("tokens")).alias("expected"))
    factor = coalesce(try_divide(F.sum("target"), F.sum("expected")), lit(1.0))
    return union([expected, targets]).groupBy("category").agg(factor.alias("factor"))
