"""Test models for holdout performance and data leakage, and solvers against brute force."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, spark_partition_id

from shoptide.functions.time import DAY, midnight
from shoptide.models import recommendations
from shoptide.models.click_fraud import predict_over_cap
from shoptide.models.forecast import hourly_forecast
from shoptide.models.propensity import purchase_propensity
from shoptide.models.recommendations import recommend
from shoptide.operators.ranking import top_n
from shoptide.plans.ads import number_clicks
from shoptide.plans.marketing import ANONYMOUS_DEVICE_ID
from shoptide.queries import items, marketing, models
from shoptide.queries.support import sql
from shoptide.sources.feeds import AD_CLICKS, BEHAVIOR
from shoptide.sources.readers import read_stored_events
from tests.support import connect_duckdb, create_df, prepend_seq, collect_sorted

CUTOFF = midnight(models.SHOP_HOLDOUT_DATE)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * negatives)


def assert_same_predictions(left, right):
    left, right = collect_sorted(left), collect_sorted(right)
    assert left and [row[:-1] for row in left] == [row[:-1] for row in right]
    np.testing.assert_allclose(
        [row[-1] for row in left], [row[-1] for row in right], rtol=1e-6
    )


def test_recommendations_approach_popularity_baseline_hit_rate_with_higher_coverage(
    spark, small_dir
):
    events = pd.read_parquet(f"{small_dir}/behavior_events.parquet")
    events = events.dropna(subset=["user_id", "item_id", "epoch_s"]).astype(
        {"item_id": int}
    )
    train, holdout = (
        events[mask].groupby("user_id").item_id.agg(set)
        for mask in (events.epoch_s < CUTOFF, events.epoch_s >= CUTOFF)
    )
    users_per_item = Counter(item for seen in train for item in seen)
    popular_items = sorted(
        users_per_item, key=lambda item: (-users_per_item[item], item)
    )
    baseline = train.map(
        lambda seen: set([item for item in popular_items if item not in seen][:10])
    )
    result = (
        models.item_recommendations(spark, small_dir).toPandas().sort_values("rank")
    )
    recommended = result.groupby("user_id").item_id.agg(set)

    def count_hits(items_by_user: pd.Series) -> int:
        return sum(
            bool(user_items & holdout.get(user, set()))
            for user, user_items in items_by_user.items()
        )

    assert all(len(recommended[user] - seen) == 10 for user, seen in train.items())
    assert result.groupby("user_id").score.is_monotonic_decreasing.all()
    assert count_hits(recommended) >= 0.85 * count_hits(baseline)
    assert len(set.union(*recommended)) >= 3 * len(set.union(*baseline))


def test_returns_fewer_recommendations_only_when_catalog_is_exhausted(
    spark, as_if_huge
):
    interactions = [(1, item, item % 2 or None, "pv", 0) for item in range(4)] + [
        (2, 0, 7, None, 0)
    ]
    ignored = [(3, 9, 1, "pv", 10), (None, 8, 1, "pv", 0)]
    result = recommend(
        create_df(spark, BEHAVIOR.schema, prepend_seq(interactions + ignored)),
        cutoff=10,
    )
    assert collect_sorted(result, "user_id", "item_id") == [(2, 1), (2, 2), (2, 3)]


def test_partitions_are_balanced_by_candidate_count(spark, as_if_huge, monkeypatch):
    rng = random.Random(0)
    prior = 5.0
    candidates_per_task = 500
    interactions = {
        (user, int(400 * rng.random() ** 2)) for user in range(1, 200) for _ in range(5)
    }
    interactions |= {(0, item) for item in range(0, 400, 3)}
    events = prepend_seq((user, item, item % 4, "pv", 0) for user, item in interactions)
    top_n_inputs = []

    def spy_top_n(df, *args):
        top_n_inputs.append(df)
        return top_n(df, *args)

    monkeypatch.setattr(recommendations, "top_n", spy_top_n)
    monkeypatch.setattr(recommendations, "PRIOR_RANGE", (prior, prior))
    monkeypatch.setattr(recommendations, "CANDIDATES_PER_TASK", candidates_per_task)
    monkeypatch.setattr(recommendations, "FRONT_PLACES", 12)
    monkeypatch.setattr(recommendations, "PLACES_PER_PAGE", 20)
    result = collect_sorted(
        recommend(create_df(spark, BEHAVIOR.schema, events), cutoff=1)
    )
    partition_sizes = list(
        Counter(collect_sorted(top_n_inputs[0].select(spark_partition_id()))).values()
    )
    assert np.mean(partition_sizes) <= candidates_per_task and max(
        partition_sizes
    ) <= 2 * np.mean(partition_sizes)

    users_per_item = Counter(item for _, item in interactions)
    category_counts = Counter(item % 4 for _, item in interactions)
    for user in range(200):
        user_category_counts = Counter(
            item % 4 for user_id, item in interactions if user_id == user
        )
        affinity = {
            category: user_category_counts[category]
            * len(interactions)
            / category_counts[category]
            + prior
            for category in category_counts
        }
        expected_scores = {
            item: count
            / len(interactions)
            * (affinity[item % 4] / (user_category_counts.total() + prior) + 1)
            / 2
            for item, count in users_per_item.items()
            if (user, item) not in interactions
        }
        actual_scores = {
            item: score for user_id, _, item, score in result if user_id == user
        }
        top_scores = sorted(expected_scores.values(), reverse=True)[:10]
        np.testing.assert_allclose(list(actual_scores.values()), top_scores)
        np.testing.assert_allclose(
            [expected_scores[item] for item in actual_scores], top_scores
        )


def test_purchase_propensity_ranks_next_day_buyers_higher(spark, small_dir):
    result = (
        models.purchase_propensity(spark, small_dir).toPandas().sort_values("user_id")
    )
    expected_labels = connect_duckdb(small_dir).sql(
        f"""SELECT user_id, count(*) FILTER (behavior = 'buy' AND epoch_s >= {CUTOFF}) > 0
            FROM behavior_events WHERE user_id IS NOT NULL AND epoch_s < {CUTOFF + DAY}
            GROUP BY 1 HAVING min(epoch_s) < {CUTOFF} ORDER BY 1"""
    )
    assert list(zip(result.user_id, result.bought)) == expected_labels.fetchall()
    assert result.probability.between(0, 1).all()
    assert area_under_curve(result.bought, result.probability) >= 0.67


def test_forecast_beats_weekly_mean_baseline(spark, small_dir):
    result = models.category_traffic_forecast(spark, small_dir).toPandas()
    views = (
        connect_duckdb(small_dir)
        .sql(sql("stored_views"))
        .df()
        .dropna(subset="category_id")
    )
    weekly_counts = (
        views[views.epoch_s.between(CUTOFF - 7 * DAY, CUTOFF - 1)]
        .groupby("category_id")
        .size()
    )
    baseline = result.category_id.map(weekly_counts).fillna(0) / 168
    assert len(result) == 24 * len(weekly_counts)
    assert result.pv.sum() == views.epoch_s.between(CUTOFF, CUTOFF + DAY - 1).sum()
    assert ((result.forecast - result.pv) ** 2).sum() <= 0.9 * (
        (baseline - result.pv) ** 2
    ).sum()


def test_forecast_is_robust_to_one_off_spike(spark):
    steady_views = [
        (1, 1, 1, "pv", CUTOFF - 3600 * hour) for hour in range(1, 169)
    ] * 10
    spike_views = [(1, 1, category, "pv", CUTOFF - 7200) for category in (1, 2)] * 2000
    result = hourly_forecast(
        create_df(spark, BEHAVIOR.schema, prepend_seq(steady_views + spike_views)),
        CUTOFF,
    )
    np.testing.assert_allclose(
        collect_sorted(result.where("category_id = 1"), "forecast"), 10, rtol=0.3
    )


@pytest.mark.parametrize("days", [1, 4])
def test_traffic_confined_to_one_hour_per_day_is_not_an_outlier(spark, days):
    evening_views = [
        (1, 1, 1, "pv", CUTOFF - 4 * 3600 - day * DAY) for day in range(days)
    ] * 2000
    result = hourly_forecast(
        create_df(spark, BEHAVIOR.schema, prepend_seq(evening_views)), CUTOFF
    )
    forecasts = [value for _, value in collect_sorted(result, "window_end", "forecast")]
    np.testing.assert_allclose(forecasts, [0] * 20 + [2000] + [0] * 3)


def test_early_warnings_identify_users_who_exceed_click_cap(spark, small_dir):
    warnings = models.click_fraud_early_warning(spark, small_dir)
    expected_sql = """SELECT user_id, ad_id, epoch_ms(epoch_s * 1000)::DATE AS day, count(*) > 100
                FROM ad_clicks WHERE user_id + ad_id IS NOT NULL AND day >= '2024-03-10'
                GROUP BY ALL HAVING count(*) >= 5 ORDER BY ALL"""
    assert (
        collect_sorted(warnings.drop("probability"))
        == connect_duckdb(small_dir).sql(expected_sql).fetchall()
    )
    result = warnings.toPandas()
    assert result.probability.between(0, 1).all()
    assert area_under_curve(result.over_cap, result.probability) >= 0.78


def test_user_segments_are_compact_and_converged(spark, small_dir):
    result = models.user_segments(spark, small_dir).toPandas()
    features = np.log1p(result[["views", "carts", "favs", "buys"]])
    centroids = features.groupby(result.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(result)), result.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum()
        <= 0.4 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("model", [recommend, purchase_propensity, hourly_forecast])
def test_holdout_events_do_not_leak_into_predictions(spark, awkward_dir, model):
    events = read_stored_events(spark, awkward_dir, BEHAVIOR)
    assert_same_predictions(
        model(events, CUTOFF).drop("bought", "pv"),
        model(events.where(col("epoch_s") < CUTOFF), CUTOFF).drop("bought", "pv"),
    )


def test_clicks_after_the_fifth_do_not_leak_into_early_warnings(spark, awkward_dir):
    clicks = read_stored_events(spark, awkward_dir, AD_CLICKS)
    holdout_date = models.SHOP_HOLDOUT_DATE
    observed_clicks = number_clicks(clicks).where(
        (col("day") < holdout_date) | (col("click_number") <= 5)
    )
    assert_same_predictions(
        predict_over_cap(clicks, holdout_date, cap=20).drop("over_cap"),
        predict_over_cap(
            observed_clicks.select(*clicks.columns), holdout_date, cap=20
        ).drop("over_cap"),
    )


def test_item_pagerank_converges_to_fixed_point(spark, awkward_dir, as_if_huge):
    views_sql = f"""SELECT user_id, epoch_s, item_id FROM ({sql("stored_views")})
                  WHERE user_id IS NOT NULL AND item_id IS NOT NULL
                  ORDER BY user_id, epoch_s, seq"""
    views = connect_duckdb(awkward_dir).sql(views_sql).fetchall()
    nodes = sorted({item for _, _, item in views})
    transitions = np.zeros((len(nodes), len(nodes)))
    for (user, epoch_s, item), (next_user, next_epoch_s, next_item) in pairwise(views):
        if user == next_user and item != next_item and next_epoch_s - epoch_s <= 1800:
            transitions[nodes.index(next_item), nodes.index(item)] += 1
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0)
    expected = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    result = dict(collect_sorted(items.item_pagerank(spark, awkward_dir)))
    assert list(result) == nodes
    np.testing.assert_allclose(list(result.values()), expected, rtol=1e-3)


def test_channel_removal_effects_match_direct_markov_chain_solution(
    spark, awkward_dir, as_if_huge
):
    histories = connect_duckdb(awkward_dir).sql(
        f"""SELECT list([behavior, channel] ORDER BY epoch_ms, seq)
            FROM (SELECT DISTINCT * FROM marketing_events)
            WHERE epoch_ms IS NOT NULL AND user_id <> '{ANONYMOUS_DEVICE_ID}' GROUP BY user_id"""
    )
    start, converted, lost = range(3)
    transitions = Counter()
    for (history,) in histories.fetchall():
        install_index = [*(behavior for behavior, _ in history), "INSTALL"].index(
            "INSTALL"
        )
        touchpoints = [
            channel
            for behavior, channel in history[:install_index]
            if behavior == "CLICK" and channel is not None
        ]
        if touchpoints:
            transitions.update(
                pairwise(
                    [
                        start,
                        *touchpoints,
                        converted if install_index < len(history) else lost,
                    ]
                )
            )
    channels = sorted({source for source, _ in transitions} - {start})
    states = [start, converted, lost, *channels]
    counts = np.array(
        [[transitions[source, target] for target in states] for source in states]
    )

    def compute_conversion_rate(removed_state) -> float:
        probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        probabilities[states.index(removed_state)] = 0
        return np.linalg.inv(np.eye(len(states)) - probabilities)[start, converted]

    result = collect_sorted(marketing.channel_removal_effect(spark, awkward_dir))
    assert [row[0] for row in result] == channels
    expected = [
        (
            compute_conversion_rate(lost),
            compute_conversion_rate(channel),
            1 - compute_conversion_rate(channel) / compute_conversion_rate(lost),
        )
        for channel in channels
    ]
    np.testing.assert_allclose([row[1:] for row in result], expected, atol=1e-12)
