"""Graph algorithms implemented as iterative joins.

Nodes that share a group, such as accounts that share an address, are linked through the group
rather than pairwise, so the cost is linear in the group size instead of quadratic. Each iteration
materializes its result to shared storage and deletes the tables it supersedes.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    every,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from shoptide.operators.rows import union
from shoptide.operators.skew import find_hot_keys, salted_join
from shoptide.session import (
    cached,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release_materialized,
    choose_partition_count,
)

LAYERS_PER_UNION = 50
LINKS_PER_TASK = 1_000_000
SETTLED_SHARE = 0.15
MOVING_SHARE = 0.15


def connected_components(
    memberships: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Return ``(node, component)``, labelling nodes linked by groups with one arbitrary member."""
    members = memberships.select(col(node_col).alias("a"), group_col)
    representatives = members.groupBy(group_col).agg(F.min("a").alias("b"))
    edges = salted_join(members, representatives, [group_col])
    return with_components(memberships.select(node_col).distinct(), node_col, edges)


def with_components(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, an arbitrary representative of the nodes connected by ``edges (a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its
    lowest-hash neighbour until no edges remain. Each iteration shrinks the graph by a constant
    factor, so even a long chain takes a logarithmic number of iterations.
    """
    edges, edge_count = _simplify_edges(edges)
    mappings = []
    while edge_count:
        min_neighbours = _find_min_hash_neighbours(edges, seed=len(mappings))
        # One step of pointer jumping shortens chains faster.
        mapping, mapping_size = materialize_with_count(
            _relabel_nodes(min_neighbours, "new", min_neighbours, 2 * edge_count)
        )
        mappings.append((mapping, mapping_size))
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", mapping, mapping_size),
            "b",
            mapping,
            mapping_size,
        )
        contracted, edge_count = _simplify_edges(relabelled)
        release_materialized(edges)
        edges = contracted
    release_materialized(edges)

    labels = nodes.withColumn("component", col(node_col))
    if not mappings:
        return labels
    composed, composed_size = mappings.pop()
    for mapping, mapping_size in reversed(mappings):
        composed = _relabel_nodes(mapping, "new", composed, composed_size)
        composed_size = mapping_size
    return _relabel_nodes(labels, "component", composed, composed_size)


def nearest_sources(
    memberships: DataFrame, sources: DataFrame, node_col: str, group_col: str
) -> DataFrame:
    """Return ``(node, hops, source)`` for nodes reachable from ``sources`` through shared groups.

    Runs a multi-source breadth-first search. ``source`` is the nearest source, with ties going to
    the smallest. Links are undirected, so a frontier can only revisit itself or the previous layer,
    and older layers never need to be rechecked. Single-member groups connect nothing and are
    excluded. Links of visited nodes are pruned once they exceed ``SETTLED_SHARE`` of those left.
    """
    members = materialize(memberships.select(node_col, group_col).distinct())
    shared_groups = (
        members.groupBy(group_col).count().filter(col("count") > 1).select(group_col)
    )
    links, link_count = materialize_with_count(
        salted_join(members, shared_groups, [group_col], "left_semi")
    )
    release_materialized(members)
    initial_frontier = sources.select(
        node_col, lit(0).cast("long").alias("hops"), col(node_col).alias("source")
    )
    frontier, frontier_size = materialize_with_count(initial_frontier.distinct())
    layers = [frontier]
    min_source = F.min("source").alias("source")
    while frontier_size:
        visited_count = 0
        with (
            _prepartitioned_join(links, link_count, node_col) as join_groups,
            _prepartitioned_join(links, link_count, group_col) as join_nodes,
        ):
            while frontier_size and visited_count <= SETTLED_SHARE * link_count:
                reached_groups = (
                    join_groups(frontier).groupBy(group_col, "hops").agg(min_source)
                )
                candidates = join_nodes(reached_groups).select(
                    node_col, (col("hops") + 1).alias("hops"), "source"
                )
                visited_count += frontier_size
                frontier, frontier_size = materialize_with_count(
                    _next_frontier(candidates, layers[-2:], node_col)
                )
                layers = _compact_layers([*layers, frontier])
        previous_links = links
        if frontier_size:
            remaining_links = salted_join(
                links, union(layers[:-1]).select(node_col), [node_col], "left_anti"
            )
            links, link_count = materialize_with_count(remaining_links)
        release_materialized(previous_links)
    return union(layers)


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute PageRank ``(node, score)`` for distinct nodes and ``(source, target, weight)`` edges.

    Scores sum to 1, and dangling nodes distribute their score uniformly. If an iteration changes no
    score by more than some fraction of the uniform base score, every score is within that fraction
    of the fixed point. Iteration stops once this error bound is within ``tolerance``.

    Hubs and closed cycles converge much more slowly than other nodes, hubs increasingly so on
    larger graphs. Once few nodes remain active, only their deltas are propagated, unless the graph
    is too small to benefit. Convergence is always confirmed by a full-graph iteration.
    """
    edges, edge_count = materialize_with_count(
        edges.withColumnRenamed("source", "node")
    )
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("out_weight"))
    score = col("score")
    has_out_edges = col("out_weight").isNotNull()
    mass_aggs = {
        "mass": F.sum(score),
        "flowing": F.sum(when(has_out_edges, score).otherwise(0.0)),
    }
    state, metrics = materialize_with_metrics(
        nodes.join(out_weights, "node", "left").withColumn("score", lit(1.0)),
        **mass_aggs,
    )
    node_count, residual = metrics["mass"], 1.0
    if not node_count:
        return state.select("node", "score")
    # Normalising the scores to sum to 1 at the end can double their relative error.
    max_residual = 0.45 * tolerance
    pruning_ratio = max_residual / 4
    is_large_graph = edge_count > LINKS_PER_TASK
    with _prepartitioned_join(edges, edge_count, "node") as join_edges:
        while residual > max_residual:
            base_score = (metrics["mass"] - damping * metrics["flowing"]) / node_count
            contributions = _compute_contributions(state, join_edges)
            grouped = union(
                [contributions, state.withColumn("flow", lit(0.0))]
            ).groupBy("node")
            next_state = grouped.agg(
                F.max("out_weight").alias("out_weight"),
                F.max("score").alias("earlier"),
                (base_score + damping * F.sum("flow")).alias("score"),
            )
            abs_delta, delta_threshold = (
                F.abs(score - col("earlier")),
                pruning_ratio * base_score,
            )
            next_state, metrics = materialize_with_metrics(
                next_state,
                moved=F.max(abs_delta),
                moving=count_if(abs_delta > delta_threshold),
                **mass_aggs,
            )
            release_materialized(state)
            state, residual = next_state, metrics["moved"] / base_score
            if (
                is_large_graph
                and residual > max_residual
                and metrics["moving"] <= MOVING_SHARE * node_count
            ):
                deltas = _propagate_deltas(
                    state, int(node_count), join_edges, damping, delta_threshold
                )
                state, metrics = materialize_with_metrics(
                    _apply_deltas(state, deltas), **mass_aggs
                )
                release_materialized(next_state, *deltas)
                # Prune less next time, in case the skipped deltas add up to too much error.
                pruning_ratio /= 2
    release_materialized(edges)
    return state.select("node", (score / metrics["mass"]).alias("score"))


def _compute_contributions(
    scores: DataFrame, join_edges: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Map ``(node, out_weight, score)`` to ``(node, flow)``, each edge's contribution to its target."""
    rates = scores.filter("out_weight IS NOT NULL").selectExpr(
        "node", "score / out_weight AS rate"
    )
    return join_edges(rates).selectExpr("target AS node", "rate * weight AS flow")


def _propagate_deltas(
    state: DataFrame,
    count: int,
    join_edges: Callable[[DataFrame], DataFrame],
    damping: float,
    delta_threshold: float,
) -> list[DataFrame]:
    """Return ``(node, score)`` tables with the last iteration's deltas and their downstream deltas.

    Deltas up to ``delta_threshold`` are skipped; the next full-graph iteration recovers them.
    """
    exceeds_threshold = F.abs("score") > delta_threshold
    deltas = state.selectExpr("node", "score - earlier AS score")
    frontier, frontier_size = materialize_with_count(deltas.filter(exceeds_threshold))
    layers = [frontier]
    with _prepartitioned_join(
        state.select("node", "out_weight"), count, "node"
    ) as with_out_weight:
        while frontier_size:
            contributions = _compute_contributions(
                with_out_weight(frontier), join_edges
            )
            deltas = contributions.groupBy("node").agg(
                (damping * F.sum("flow")).alias("score")
            )
            frontier, frontier_size = materialize_with_count(
                deltas.filter(exceeds_threshold)
            )
            layers = _compact_layers([*layers, frontier])
    return layers


def _apply_deltas(state: DataFrame, deltas: list[DataFrame]) -> DataFrame:
    """Return ``(node, out_weight, score)``, adding ``deltas`` to the previous iteration's scores."""
    return (
        union([state.selectExpr("node", "out_weight", "earlier AS score"), *deltas])
        .groupBy("node")
        .agg(F.max("out_weight").alias("out_weight"), F.sum("score").alias("score"))
    )


@contextmanager
def _prepartitioned_join(
    links: DataFrame, size: int, key: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Cache ``links`` partitioned and sorted by salted ``key``; yield a join reusing that layout."""
    hot_keys = find_hot_keys(links, [key])
    join_keys = [key, "salt"] if hot_keys else [key]
    links = hot_keys.scattered(links) if hot_keys else links
    num_partitions = choose_partition_count(links.sparkSession, size / LINKS_PER_TASK)
    partitioned = links.repartition(num_partitions, *join_keys).sortWithinPartitions(
        *join_keys
    )
    with cached(partitioned):
        hinted = partitioned.hint("merge")
        yield lambda df: hinted.join(
            hot_keys.replicated(df) if hot_keys else df, join_keys
        )


def _next_frontier(
    candidates: DataFrame, recent_layers: list[DataFrame], node_col: str
) -> DataFrame:
    """Return the minimum ``hops`` and ``source`` for each candidate node not in ``recent_layers``."""
    return (
        union([candidates.withColumn("fresh", lit(True)), *recent_layers])
        .groupBy(node_col)
        .agg(
            F.min("hops").alias("hops"),
            F.min("source").alias("source"),
            every(col("fresh").isNotNull()).alias("fresh"),
        )
        .filter("fresh")
        .drop("fresh")
    )


def _compact_layers(layers: list[DataFrame]) -> list[DataFrame]:
    """Compact all but the last two layers into one table once they exceed ``LAYERS_PER_UNION``."""
    if len(layers) <= LAYERS_PER_UNION:
        return layers
    compacted = materialize(union(layers[:-2]).hint("rebalance"))
    release_materialized(*layers[:-2])
    return [compacted, *layers[-2:]]


def _simplify_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and duplicate edges, returning the remaining edges and their count."""
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return materialize_with_count(
        edges.filter(col("a") != col("b")).select(*endpoints).distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(old, new)``, mapping each node to its lowest-hash neighbour, including itself."""
    a_has_lower_hash = xxhash64("a", lit(seed)) < xxhash64("b", lit(seed))
    candidates = edges.select(
        explode(array("a", "b")).alias("old"),
        when(a_has_lower_hash, col("a")).otherwise(col("b")).alias("new"),
    )
    return candidates.groupBy("old").agg(
        min_by("new", xxhash64("new", lit(seed))).alias("new")
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, size: int
) -> DataFrame:
    """Replace node IDs in ``column`` using the ``(old, new)`` mapping, keeping unmapped IDs."""
    lookup = mapping.select(col("old").alias(column), col("new").alias("merged"))
    joined = salted_join(df, lookup, [column], "left", lookup_rows=size)
    return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)
