"""Tests for atomic table writes and idempotent batch jobs, on synthetic data."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col

from shoptide.jobs import feeds, orders, payments, rankings, reports, traffic
from shoptide.queries.support import sql
from shoptide.session import (
    cached,
    materialize,
    release_materialized,
    get_shared_folder,
    temporary_tables,
)
from shoptide.sources.feeds import BEHAVIOR, LINE_SCHEMA, ORDERS, RECEIPTS, TEXT_FEEDS
from shoptide.sources.outputs import Outputs
from shoptide.sources.tables import Table, create_empty_df
from tests.awkward_feeds import MIDNIGHT as T
from tests.awkward_feeds import write_empty_feeds
from tests.support import (
    connect_duckdb,
    create_df,
    prepend_seq,
    collect_sorted,
    write_parquet,
)

SCHEMA = "part int, key int, value string"


def test_failed_write_leaves_table_unchanged(spark, output):
    df = create_df(spark, SCHEMA, [(0, 1, "kept")])
    Table(spark, output, "part").replace(df)
    invalid_df = df.repartition(2).withColumn(
        "value", col("value").cast("int").cast("string")
    )
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        Table(spark, output).replace(invalid_df)
    assert collect_sorted(Table(spark, output).read()) == [(0, 1, "kept")]


def test_upsert_rewrites_only_affected_partitions(spark, output):
    table = Table(spark, output, "part")
    table.replace(create_df(spark, SCHEMA, [(0, 1, "a"), (-1, 2, "b"), (-1, 3, "c")]))
    unaffected_dirs = table.folders(["0"])
    snapshot_df = table.read()
    assert table.upsert(
        create_df(spark, SCHEMA, [(-1, 2, "B"), (5, 4, "D")]), ["key"]
    ) == {"-1", "5"}
    assert collect_sorted(table.read(), "value") == [("B",), ("D",), ("a",), ("c",)]
    assert table.folders(["0"]) == unaffected_dirs
    assert snapshot_df.count() == 3


def test_partition_values_are_collected_in_the_stage_that_populates_the_cache(
    spark, output
):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    with cached(spark.range(100).withColumn("part", col("id") % 3 - 1)) as df:
        sc.setLocalProperty("spark.jobGroup.id", output)
        try:
            assert Table(spark, output, "part").partitions_of(df) == {"-1", "0", "1"}
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(output))
    assert [len(job.stageIds) for job in jobs] == [1]


def test_empty_dataframe_has_no_partition_values(spark, output):
    table = Table(spark, output, "part")
    df = create_df(spark, SCHEMA, [(0, 1, "a")])
    for empty_df in (
        create_empty_df(spark, df.schema),
        df.filter("key < 0"),
        df.subtract(df),
    ):
        assert table.partitions_of(empty_df) == set()
        with cached(empty_df):
            assert table.partitions_of(empty_df) == set()


def test_concurrent_writer_is_rejected(spark, output):
    first_writer = Table(spark, output)
    second_writer = Table(spark, output)
    df = create_df(spark, SCHEMA, [])
    first_writer.replace(df)
    with pytest.raises(FileExistsError):
        second_writer.replace(df)


def test_writer_cleans_up_only_its_own_expired_versions(spark, output, monkeypatch):
    monkeypatch.setattr("shoptide.sources.tables.VERSIONS_KEPT", 1)
    df = create_df(spark, SCHEMA, [(0, 1, "a")])
    Table(spark, output).replace(df)
    table = Table(spark, output)
    previous_writer_dirs = table.folders()
    table.replace(df)
    table.replace(df)
    assert table.unused_folders() == previous_writer_dirs


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_ingest_preserves_rejected_lines_and_is_idempotent(spark, output):
    lines_df = create_df(
        spark, LINE_SCHEMA, [(1, "a1,card,5"), (2, " a2;card;5 "), (3, "a1,card,5")]
    )
    for _ in range(2):
        outputs = feeds.ingest(spark, lines_df, output, "receipt_lines")
    assert collect_sorted(outputs.read("events")) == [
        (1, "a1", "card", 5),
        (3, "a1", "card", 5),
    ]
    assert collect_sorted(outputs.read("rejects")) == [
        (2, " a2;card;5 ", "too_few_fields")
    ]
    with pytest.raises(feeds.MalformedFeedError, match="seq 2"):
        feeds.ingest(spark, lines_df, output, "receipt_lines", strict=True)


def test_strict_validation_writes_report_and_valid_feeds_before_raising(
    spark, tmp_path, output
):
    feeds_dir = write_empty_feeds(tmp_path / "feeds")
    write_parquet(
        Path(feeds_dir, "receipt_lines.parquet"), LINE_SCHEMA, [(1, "a1,card,5")]
    )
    write_parquet(
        Path(feeds_dir, "order_lines.parquet"),
        LINE_SCHEMA,
        [(1, "1,pay,a1,5"), (8, "1")],
    )
    with pytest.raises(
        feeds.MalformedFeedError, match="order_lines: first bad line has seq 8"
    ):
        feeds.validate_feeds(spark, feeds_dir, output, strict=True)
    outputs = Outputs(spark, output)
    assert outputs.read("report").count() == 6
    assert collect_sorted(outputs.read("receipts")) == [(1, "a1", "card", 5)]
    assert not outputs.table("order_events").exists


def test_repeated_merge_adds_no_files_to_history(spark, output):
    history_df = create_df(
        spark, BEHAVIOR.schema, [(1, 1, 1, 1, "pv", T), (2, None, 1, 1, "pv", T - 1)]
    )
    lines_df = create_df(
        spark, LINE_SCHEMA, [(1, f"01,1,1, pv,{T}"), (2, f"2,1,1,pv,{T}"), (3, None)]
    )
    outputs = feeds.seed_history(spark, history_df, output)
    previous_day_dirs = outputs.table("history").folders(["2024-03-10"])
    first_merge_dirs = (
        feeds.merge_into_history(spark, lines_df, output).table("history").folders()
    )
    second_merge_dirs = (
        feeds.merge_into_history(spark, lines_df, output).table("history").folders()
    )
    assert set(previous_day_dirs) < set(first_merge_dirs) == set(second_merge_dirs)
    assert collect_sorted(outputs.read("history"), "user_id") == [(None,), (1,), (2,)]
    assert outputs.read("quarantine").count() == 1


def test_merge_caches_raw_text_only_for_malformed_lines(spark, output):
    lines_df = create_df(spark, LINE_SCHEMA, [(1, f"1,1,1,pv,{T}"), (2, " 1;1 ")])
    with patch.object(feeds, "cached", wraps=cached) as cached_spy:
        outputs = feeds.merge_into_history(spark, lines_df, output)
    assert collect_sorted(cached_spy.call_args.args[0], "seq", "line") == [
        (1, None),
        (2, " 1;1 "),
    ]
    assert collect_sorted(outputs.read("quarantine")) == [
        (2, " 1;1 ", "too_few_fields")
    ]


def test_merge_deduplicates_across_null_duplicate_empty_and_malformed_loads(
    spark, output
):
    history_df = create_df(
        spark, BEHAVIOR.schema, [(1, None, 1, None, None, T), (2, 1, 1, 1, "pv", None)]
    )
    lines_with_duplicates = [
        (1, f"2,1,1,,{T}"),
        (1, f"2,1,1,,{T}"),
        (2, f"2,1,1,pv,{T - 1}"),
    ]
    for lines in ([], [(3, None), (3, None), (4, "")], lines_with_duplicates):
        feeds.seed_history(spark, history_df.union(history_df), output)
        outputs = feeds.merge_into_history(
            spark, create_df(spark, LINE_SCHEMA, lines), output
        )
    assert collect_sorted(outputs.read("history")) == [
        (None, 1, None, None, T, date(2024, 3, 11)),
        (2, 1, 1, "", T, date(2024, 3, 11)),
        (2, 1, 1, "pv", T - 1, date(2024, 3, 10)),
    ]
    assert collect_sorted(outputs.read("quarantine"), "seq", "line") == [
        (3, None),
        (4, ""),
    ]


@pytest.mark.parametrize("step", ["accepted", "rejected"])
def test_merge_can_be_rerun_after_partial_failure(spark, output, step):
    lines_df = create_df(spark, LINE_SCHEMA, [(1, f"1,1,1,pv,{T}"), (2, " 1;1 ")])
    with patch.object(feeds, step, side_effect=OSError), pytest.raises(OSError):
        feeds.merge_into_history(spark, lines_df, output)
    outputs = feeds.merge_into_history(spark, lines_df, output)
    assert collect_sorted(outputs.read("history"), "user_id") == [(1,)]
    assert collect_sorted(outputs.read("quarantine")) == [
        (2, " 1;1 ", "too_few_fields")
    ]


def test_merge_item_counts_is_idempotent_per_load_id(spark, output):
    events_df = create_df(spark, BEHAVIOR.schema, [(1, None, 5, 1, "pv", T)])
    for load_id in ("monday", "tuesday", "monday"):
        outputs = traffic.merge_item_counts(spark, events_df, output, load_id)
    assert collect_sorted(outputs.read("item_counts")) == [
        (date(2024, 3, 11), 5, 2, 0, 0, 0)
    ]


def test_backfill_overwrites_only_requested_day_with_lookback_across_midnight(
    spark, output
):
    def create_page_view_df(item_id: int):
        return create_df(spark, BEHAVIOR.schema, [(1, 1, item_id, 1, "pv", T - 600)])

    rankings.backfill_hot_items(spark, create_page_view_df(1), output)
    outputs = rankings.backfill_hot_items(
        spark, create_page_view_df(2), output, days=[date(2024, 3, 11)]
    )
    assert collect_sorted(
        outputs.read("rankings").groupBy("day", "item_id").count()
    ) == [
        (date(2024, 3, 10), 1, 1),
        (date(2024, 3, 11), 2, 11),
    ]


def test_rerunning_daily_close_clears_resolved_exceptions(spark, output):
    payments_df = create_df(
        spark, ORDERS.schema, prepend_seq([(1, "pay", "a", T), (2, "pay", "b", T - 60)])
    )
    receipts_df = create_df(
        spark, RECEIPTS.schema, [(1, "a", "card", T - 5), (2, "b", "card", T - 60)]
    )
    payments.close_days(spark, payments_df, receipts_df.limit(0), output)
    outputs = payments.close_days(
        spark, payments_df, receipts_df, output, days=[date(2024, 3, 11)]
    )
    assert collect_sorted(outputs.read("exceptions"), "tx_id") == [("b",)]
    assert collect_sorted(outputs.read("summary")) == [
        (date(2024, 3, 10), "unmatched_pay", None, 1, None),
        (date(2024, 3, 11), "matched", "card", 1, -5.0),
    ]


def test_only_materialized_tables_are_released(spark, tmp_path):
    source_df = spark.read.parquet(
        write_parquet(tmp_path / "given.parquet", SCHEMA, [(0, 1, "a")])
    )
    with temporary_tables():
        (materialized_file,) = materialize(source_df).inputFiles()
        release_materialized(source_df)
    assert (
        not Path(materialized_file.removeprefix("file:")).exists()
        and source_df.count() == 1
    )


def test_order_merge_leaves_other_id_range_partitions_unchanged(spark, output):
    def merge_events(*rows):
        events_df = create_df(spark, ORDERS.schema, prepend_seq(rows))
        return orders.merge_order_status(spark, events_df, output).table("orders")

    table_before = merge_events(
        (1, "create", "", T), (orders.IDS_PER_RANGE, "create", "", T)
    )
    table_after = merge_events((1, "pay", "a", T + 5))
    assert table_after.folders(["1"]) == table_before.folders(["1"])
    assert collect_sorted(table_after.read(), "shelf", "status") == [
        (0, "paid"),
        (1, "timeout"),
    ]


def test_lateness_audit_rows_match_reference_counts(spark, awkward_dir, output):
    late_df = feeds.audit_lateness(spark, awkward_dir, output).read("late")
    reference_sql = f"SELECT feed, day, late FROM ({sql('late_rows_audit')}) WHERE late > 0 ORDER BY ALL"
    expected = connect_duckdb(awkward_dir).sql(reference_sql).fetchall()
    assert collect_sorted(late_df.groupBy("feed", "day").count()) == expected


def test_item_reports_are_also_written_as_text(spark, output):
    events_df = create_df(
        spark,
        BEHAVIOR.schema,
        prepend_seq((1, item_id, 1, "pv", T) for item_id in (5, 5, 4)),
    )
    report_df = rankings.write_item_reports(
        spark, events_df, output, size=60, slide=60
    ).read("text")
    expected_lines = [
        "2024-03-11 00:01:00.0",
        "1. item=5 views=2",
        "2. item=4 views=1",
        "",
    ]
    assert [row.value for row in report_df.collect()] == expected_lines


def test_publish_quarantines_events_containing_the_delimiter(spark, tmp_path, output):
    events_df = create_df(
        spark,
        BEHAVIOR.schema,
        prepend_seq((1, 2, 3, event_type, 4) for event_type in ("pv", "a,b")),
    )
    outputs = feeds.publish_behavior(
        spark, events_df, f"text:{tmp_path / 'topic'}", output
    )
    assert collect_sorted(spark.read.text(str(tmp_path / "topic"))) == [("1,2,3,pv,4",)]
    assert collect_sorted(outputs.read("quarantine"), "seq", "reason") == [
        (2, "separator_in_text")
    ]


def test_daily_report_totals_match_detail_tables_after_rerun(
    spark, awkward_dir, few_tasks, output
):
    for _ in range(2):
        sources = (f"{awkward_dir}/{name}.parquet" for name in TEXT_FEEDS)
        outputs = reports.daily_report(spark, *sources, output)
    totals_df = (
        outputs.read("report")
        .groupBy()
        .sum("login_alerts", "problem_orders", "unmatched_txs")
    )
    detail_tables = ("login_alerts", "problem_orders", "unmatched_transactions")
    assert list(totals_df.first()) == [
        outputs.read(name).count() for name in detail_tables
    ]
    assert (
        outputs.read("blacklist").count()
        and outputs.read("order_lines/rejects").count()
    )
