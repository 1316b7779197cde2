"""Test the general-purpose operators against brute-force reference results."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shoptide import session
from shoptide.operators import graphs, ranking
from shoptide.operators.baskets import find_frequent_pairs
from shoptide.operators.graphs import connected_components, nearest_sources, pagerank
from shoptide.operators.joins import interval_join
from shoptide.operators.markov import removal_effects
from shoptide.operators.ranking import window_top_n
from shoptide.operators.skew import find_hot_keys, grid_join, salted_join
from shoptide.operators.sliding import (
    SlidingWindows,
    add_up_spans,
    count_spans,
    sliding_distinct,
)
from shoptide.operators.timeline import SLICE, Timeline
from shoptide.session import materialize, get_shared_folder
from shoptide.sources.files import Folder
from tests.support import create_df, prepend_seq, collect_sorted


def test_running_aggregates_carry_across_hot_key_slices(spark, as_if_huge):
    rng = random.Random(0)
    keys = [("a", None), (None, "a"), (None, None), ("hot", "hot"), ("hot", "hot")]
    rows = prepend_seq(
        (
            *rng.choice([*keys, (str(n), "")]),
            rng.randint(-2, 2),
            None if n % 3 else n % 17,
        )
        for n in range(600)
    )
    events = create_df(
        spark, "seq bigint, a string, b string, time bigint, value bigint", rows
    )
    value = col("value")
    result = (
        Timeline.of(events, ["a", "b"], ["time", "seq"])
        .running_sum("total", col("time"))
        .running_max("most", value)
        .latest("last", value)
        .previous("before", value)
    )
    expected = []
    for key in {row[1:3] for row in rows}:
        key_rows = sorted(
            (time, seq, value) for seq, *k, time, value in rows if tuple(k) == key
        )
        seen = []
        for (_, seq, value), total in zip(
            key_rows, accumulate(time for time, _, _ in key_rows)
        ):
            previous = seen[-1] if seen else None
            seen += [] if value is None else [value]
            max_and_latest = (max(seen), seen[-1]) if seen else (None, None)
            expected.append((seq, total, *max_and_latest, previous))
    assert collect_sorted(
        result.rows, "seq", "total", "most", "last", "before"
    ) == sorted(expected)


def test_hot_key_with_identical_timestamps_is_sliced_evenly(spark):
    events = spark.range(300_000).selectExpr(
        "id seq", "if(id % 3 = 0, -1, id) key", "7L time"
    )
    slice_sizes = (
        Timeline.of(events, ["key"], ["time", "seq"])
        .sliced.groupBy("key", SLICE)
        .count()
    )
    assert slice_sizes.agg(F.max("count")).first()[0] < 15_000


def test_timeline_with_hot_key_scans_source_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    source = spark.range(90_000, numPartitions=2).selectExpr(
        "id seq", "if(id % 3 = 0, -1, id) key"
    )
    timeline = Timeline.of(
        source.mapInArrow(count_rows, source.schema), ["key"], ["seq"]
    )
    result = timeline.previous("before", col("seq")).running_sum("place", lit(1)).rows
    assert timeline.hot
    assert tuple(result.agg(F.max("place"), F.count("before")).first()) == (
        30_000,
        29_999,
    )
    assert rows_read.value == 2 * 90_000


def test_unskewed_keys_use_plain_window(spark):
    events = spark.range(300_000).selectExpr("id AS seq", "id % 1000 AS key")
    assert not find_hot_keys(events, ["key"])
    assert Timeline.of(events, ["key"], ["seq"]).sliced is events


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_huge, how):
    keys = [1] * 50 + [None] * 50 + [2, 3]
    df = create_df(spark, "seq bigint, key int", enumerate(keys))
    lookup = create_df(
        spark, "key int, name string", [(1, "a"), (1, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted(salted_join(df, lookup, ["key"], how)) == collect_sorted(
        df.join(lookup, "key", how)
    )


def test_grid_join_emits_each_pair_once_with_skew_on_either_side(spark, as_if_huge):
    left = create_df(
        spark, "a bigint, key int", enumerate([1] * 30 + [2] * 30 + [3, 4, 5])
    )
    right = create_df(
        spark, "b bigint, key int", enumerate([2] * 30 + [3] * 30 + [1, 4, 6])
    )
    assert collect_sorted(grid_join(left, right, ["key"])) == collect_sorted(
        left.join(right, "key")
    )


@pytest.mark.parametrize("size, slide", [(60, 5), (10, 10), (25, 10)])
def test_sliding_windows_support_any_size_and_slide(spark, size, slide):
    rng = random.Random(size)
    windows = SlidingWindows(size, slide)
    rows = [(int(rng.paretovariate(0.7)), rng.randint(-150, 150)) for _ in range(1500)]
    rows.append((1, 900))
    counts_by_window = defaultdict(Counter)
    for key, epoch_s in rows:
        for end in range(epoch_s + 1, epoch_s + size + 1):
            if end % slide == 0:
                counts_by_window[end][key] += 1
    events = create_df(spark, "key bigint, epoch_s bigint", rows)

    assert collect_sorted(sliding_distinct(events, [], "key", windows)) == sorted(
        (end, counts.total(), len(counts)) for end, counts in counts_by_window.items()
    )
    assert collect_sorted(
        window_top_n(count_spans(events, ["key"], windows), "key", windows, 3)
    ) == sorted(
        (end, rank, key, counts[key])
        for end, counts in counts_by_window.items()
        for rank, key in enumerate(
            sorted(counts, key=lambda k: (-counts[k], k))[:3], start=1
        )
    )


@pytest.mark.parametrize("lower, upper", [(0, 0), (2, 9), (-7, -1)])
def test_interval_join_with_asymmetric_bounds(spark, lower, upper):
    times = list(range(-40, 40, 3)) + list(range(-40, 40, 2))
    left, right = (
        create_df(spark, f"key int, {n} bigint", [(1, t) for t in times]) for n in "ab"
    )
    assert collect_sorted(
        interval_join(left, right, ["key"], ("a", "b"), lower, upper)
    ) == sorted((1, a, b) for a in times for b in times if lower <= b - a <= upper)


def test_oversized_basket_is_counted_without_pair_explosion(spark):
    baskets = [
        range(100_000),
        range(0, 300, 2),
        [2, 4, 5, -1],
        [4, 5, -1],
        [7],
        [-1, -2],
    ]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    result = find_frequent_pairs(
        create_df(spark, "owner int, item int", rows + rows[-9:]), ["owner"], "item"
    )
    pair_counts = Counter(
        pair for basket in baskets[1:] for pair in combinations(sorted(basket), 2)
    )
    pair_counts.update([pair for pair in pair_counts if pair[0] >= 0])
    expected = sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= 2
    )
    assert collect_sorted(result, "item_a", "item_b", "together") == expected


def test_connected_components_with_long_chain_large_group_and_isolated_node(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [(node, f"link {a}") for a, b in pairwise(chain) for node in (a, b)]
    edges += [(node, "busy") for node in range(100, 400)] + [
        (-5, "alone"),
        (-5, "alone"),
    ]
    result = connected_components(
        create_df(spark, "node bigint, via string", edges), "node", "via"
    )
    members = defaultdict(list)
    for node, component in collect_sorted(result):
        members[component].append(node)
    assert sorted(members.values()) == [[-5], list(range(60)), list(range(100, 400))]


def test_nearest_sources_picks_closest_and_breaks_ties_by_smallest_id(
    spark, monkeypatch
):
    monkeypatch.setattr("shoptide.operators.graphs.LAYERS_PER_UNION", 2)
    edges = [
        (node, f"link {a}") for a, b in pairwise([9, 20, 21, 22, 1]) for node in (a, b)
    ]
    memberships = create_df(spark, "node bigint, via string", [*edges, (50, "apart")])
    sources = create_df(spark, "node bigint", [(9,), (1,), (1,), (77,)])
    assert collect_sorted(nearest_sources(memberships, sources, "node", "via")) == [
        (1, 0, 1),
        (9, 0, 9),
        (20, 1, 9),
        (21, 2, 1),
        (22, 1, 1),
        (77, 0, 77),
    ]


def test_pagerank_with_rank_sink_dangling_node_and_isolated_node(spark):
    edges = [(0, 1, 3), (0, 2, 1), (1, 0, 1), (1, 3, 1), (3, 4, 1), (4, 3, 1)]
    transitions = np.zeros((6, 6))
    for source, target, weight in edges:
        transitions[target, source] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    expected = np.linalg.solve(
        np.eye(6) - 0.5 * transitions / transitions.sum(axis=0), np.full(6, 0.5 / 6)
    )
    edges_df = create_df(spark, "source bigint, target bigint, weight bigint", edges)
    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_table_count = len(shared_folder.names())
    result = pagerank(spark.range(6).toDF("node"), edges_df, damping=0.5)
    assert len(shared_folder.names()) == initial_table_count + 1
    np.testing.assert_allclose(
        [score for _, score in collect_sorted(result)], expected, rtol=1e-3
    )


def test_pagerank_does_not_rewrite_all_scores_for_slowly_converging_cycle(
    spark, as_if_huge, few_tasks, monkeypatch
):
    rng, num_nodes = random.Random(0), 300
    edges = [(0, 1, 1), (1, 0, 1), (2, 0, 5)]
    edges += [
        (node, target, 1)
        for node in range(5, num_nodes)
        for target in rng.sample(range(3, num_nodes), 8)
    ]
    edges += [(4, target, 2) for target in range(5, num_nodes)]
    transitions = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        transitions[target, source] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(num_nodes) - 0.75 * transitions / transitions.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(num_nodes, 0.25 / num_nodes))
    score_row_counts = []

    def spy_materialize(df):
        table = materialize(df)
        score_row_counts.append(table.count() if "score" in table.columns else 0)
        return table

    monkeypatch.setattr(session, "materialize", spy_materialize)
    monkeypatch.setattr(graphs, "LINKS_PER_TASK", 1000)
    edges_df = create_df(spark, "source bigint, target bigint, weight bigint", edges)
    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_table_count = len(shared_folder.names())
    result = pagerank(spark.range(num_nodes).toDF("node"), edges_df, damping=0.75)
    assert len(shared_folder.names()) == initial_table_count + 1
    np.testing.assert_allclose(
        [score for _, score in collect_sorted(result)], expected, rtol=1e-3
    )
    assert sum(score_row_counts) <= 16 * num_nodes


def test_removal_effects_with_self_loop_and_non_converting_state(spark):
    transitions = [
        ("in", "a", 3),
        ("in", "c", 1),
        ("a", "a", 1),
        ("a", "b", 2),
        ("a", "won", 1),
    ]
    transitions += [("b", "won", 1), ("b", "out", 1), ("c", "out", 1)]
    transitions_df = create_df(
        spark, "source string, target string, cnt bigint", transitions
    )
    result = collect_sorted(removal_effects(transitions_df, "in", "won"))
    assert [row[0] for row in result] == ["a", "b", "c"]
    expected = [(0.5, 0, 1), (0.5, 0.25, 0.5), (0.5, 0.5, 0)]
    np.testing.assert_allclose([row[1:] for row in result], expected, atol=1e-12)


@pytest.mark.parametrize("slots, tail_is_dropped", [(2**16, True), (2, False)])
def test_long_tail_keys_are_pruned_before_aggregation(
    spark, monkeypatch, slots, tail_is_dropped
):
    top_key_rows = [
        (key, epoch_s) for epoch_s in range(100) for key in (None, None, None, 1, 1)
    ]
    tail_rows = [(key, 30 + key % 30) for key in range(2, 500)]
    events = create_df(spark, "key bigint, epoch_s bigint", top_key_rows + tail_rows)
    windows = SlidingWindows(20, 5)
    aggregation_inputs = []

    def spy_add_up_spans(spans, *args):
        aggregation_inputs.append(spans)
        return add_up_spans(spans, *args)

    monkeypatch.setattr(ranking, "add_up_spans", spy_add_up_spans)
    monkeypatch.setattr(ranking, "SLOTS_PER_BLOCK", slots)
    result = window_top_n(count_spans(events, ["key"], windows), "key", windows, 2)
    assert collect_sorted(result) == [
        (end, rank, key, rate * (min(end, 100) - max(end - 20, 0)))
        for end in range(5, 120, 5)
        for rank, key, rate in [(1, None, 3), (2, 1, 2)]
    ]
    assert (
        aggregation_inputs[-1].select("key").distinct().count() == 2
    ) == tail_is_dropped
