"""Tests that estimates stay within error bounds, even when user cardinality exceeds sketch capacity."""

import math

import pytest

from shoptide.jobs.traffic import flag_returning_visitors
from shoptide.queries import items, traffic
from shoptide.queries.support import sql
from tests.support import connect_duckdb, collect_sorted


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("crowded")
    spark.range(400_000).selectExpr(
        "id AS seq",
        "pmod(xxhash64(id, 1), 150000) AS user_id",
        "pmod(xxhash64(id, 2), if(id % 3 = 0, 1 + id % 150, 200000)) AS item_id",
        "int(pmod(xxhash64(id, 3), 3)) AS category_id",
        "'pv' AS behavior",
        "1709510400 + 86400 * element_at(array(0L, 1L, 7L), 1 + pmod(hash(id), 3)) AS epoch_s",
    ).write.parquet(str(directory / "behavior_events.parquet"))
    return str(directory)


@pytest.fixture(params=["awkward_dir", "crowded_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_results(data_dir: str, statement: str) -> list[tuple]:
    visits_cte = "visits AS (FROM views WHERE user_id IS NOT NULL)"
    query = f"WITH views AS ({sql('stored_views')}), {visits_cte} {statement}"
    return sorted(connect_duckdb(data_dir).sql(query).fetchall())


def is_close(estimate: int, exact: int, scale: int | None = None) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * (scale or exact))


def test_hourly_visitors_within_error_bounds(spark, few_tasks, data_dir):
    hourly_sql = (
        "SELECT hour_end, count(*), count(DISTINCT user_id) FROM visits GROUP BY 1"
    )
    expected = query_exact_results(data_dir, hourly_sql)
    actual = collect_sorted(traffic.approx_unique_visitors(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(is_close(approx[2], exact[2]) for approx, exact in zip(actual, expected))


def test_daily_and_weekly_reach_within_error_bounds(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT d.category_id, d.day, count(DISTINCT user_id) FILTER (v.day = d.day),
                  count(DISTINCT user_id)
           FROM (SELECT DISTINCT category_id, day FROM visits) d
           JOIN visits v ON v.category_id = d.category_id AND d.day - v.day BETWEEN 0 AND 6
           GROUP BY 1, 2""",
    )
    actual = collect_sorted(traffic.approx_category_reach(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        is_close(approx[2], exact[2]) and is_close(approx[3], exact[3])
        for approx, exact in zip(actual, expected)
    )


def test_audience_overlap_within_error_bounds(spark, data_dir):
    audiences_sql = "SELECT category_id, list(user_id) FROM visits WHERE category_id NOTNULL GROUP BY 1"
    audiences = {
        category: set(users)
        for category, users in query_exact_results(data_dir, audiences_sql)
    }
    actual = collect_sorted(traffic.approx_audience_overlap(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (a, b) for a in audiences for b in audiences if a < b
    ]
    for a, b, approx_intersection, approx_union in actual:
        exact_union = len(audiences[a] | audiences[b])
        assert is_close(approx_union, exact_union) and is_close(
            approx_intersection, len(audiences[a] & audiences[b]), exact_union
        )


def test_heavy_hitters_within_error_bounds(spark, data_dir):
    expected = query_exact_results(
        data_dir,
        """SELECT day, item_id, count(*) AS n, sum(n) OVER (PARTITION BY day) AS total
           FROM views WHERE item_id IS NOT NULL GROUP BY 1, 2 QUALIFY n >= total * 0.005""",
    )
    allowed = {row[:2]: row[2:] for row in expected}
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(items.approx_heavy_items(spark, data_dir))
    }
    required = {key for key, (views, total) in allowed.items() if views * 100 >= total}
    assert required and required <= set(actual) <= set(allowed)
    for key, (estimate, total) in actual.items():
        assert total == allowed[key][1]
        assert abs(estimate - allowed[key][0]) <= math.ceil(0.002 * total)


def test_returning_visitors_have_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    expected = query_exact_results(
        data_dir,
        "SELECT DISTINCT day, user_id, day > min(day) OVER (PARTITION BY user_id) FROM visits",
    )
    actual = collect_sorted(traffic.approx_returning_visitors(spark, data_dir))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    mismatches = [approx for approx, exact in zip(actual, expected) if approx != exact]
    assert all(
        seen_before and day > expected[0][0] for day, _, seen_before in mismatches
    )
    assert len(mismatches) <= 3 + 0.001 * sum(
        not is_returning for _, _, is_returning in expected
    )


def test_daily_loads_reuse_and_grow_persisted_bloom_filter(spark, few_tasks, output):
    def run_daily_load(day: int, user_ids: range):
        events_df = spark.range(user_ids.start, user_ids.stop).selectExpr(
            "id AS user_id", "'pv' AS behavior", f"{day} * 86400L AS epoch_s"
        )
        return flag_returning_visitors(spark, events_df, output)

    for day, user_ids in [
        (1, range(100)),
        (2, range(50, 20_000)),
        (2, range(50, 20_000)),
    ]:
        run_daily_load(day, user_ids)
    outputs = run_daily_load(9, range(-1000, 30))
    returning_counts_df = (
        outputs.read("visitors").filter("seen_before").groupBy("day").count()
    )
    (_, second_day_count), (_, last_day_count) = collect_sorted(returning_counts_df)
    assert 50 <= second_day_count <= 60 and 30 <= last_day_count <= 33
    assert outputs.read("visitors").count() == 100 + 19_950 + 1030
    generation_counts_df = (
        outputs.read("seen").select("day", "blocks").distinct().groupBy("day").count()
    )
    assert [count for _, count in collect_sorted(generation_counts_df)][0::2] == [1, 3]
