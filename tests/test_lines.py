"""Tests for reading, parsing and encoding lines. Malformed lines and addresses are synthetic."""

from functools import reduce

import pytest
from pyspark.sql.functions import col

from shoptide.functions.bitmaps import bitmap_slot
from shoptide.session import session_settings
from shoptide.sources.feeds import BEHAVIOR, LINE_SCHEMA, REQUESTS
from shoptide.sources.lines import filter_accepted, encode_line, parse_lines
from shoptide.sources.readers import read_lines
from shoptide.sources.topics import MAX_TOPIC_PARTITIONS, Topic, records_as_lines
from tests.support import create_df, prepend_seq, collect_sorted

BEHAVIOR_LINES = {
    " +007\t, -2 ,3,\tPV ,0\r": "ok",
    "-9223372036854775808,2,2147483647,,9999999999,more,fields": "ok",
    None: "too_few_fields",
    "x,2,3,pv": "too_few_fields",
    "9223372036854775808,2,3,pv,5": "bad_id",
    "1,2,2147483648,pv,5": "bad_id",
    "\ufeff1,2,3,pv,5": "bad_id",
    "1\x7f,2,3,pv,5": "bad_id",
    "1 1,2,3,pv,": "bad_id",
    "1,2,3,pv,": "bad_time",
    "1,2,3,pv,-1": "bad_time",
    "1,2,3,pv,5.0": "bad_time",
    "1,2,3,pv,10000000000": "bad_time",
}

LOG_TIMES = {
    "01/01/1970:00:00:00": 0,
    "29/02/2024:23:59:59": 1_709_251_199,
    "10/03/2024:02:30:00": 1_710_037_800,
    "31/12/1969:23:59:59": None,
    "29/02/2023:00:00:00": None,
    "01/03/2024:24:00:00": None,
    "01/03/2024:00:00:60": None,
    "1/3/2024:00:00:00": None,
    "01/Mar/2024:00:00:00": None,
}


def create_lines_df(spark, lines):
    return create_df(spark, LINE_SCHEMA, prepend_seq((line,) for line in lines))


def test_status_reports_first_parse_error_per_line(spark):
    parsed_df = parse_lines(create_lines_df(spark, BEHAVIOR_LINES), BEHAVIOR)
    assert dict(collect_sorted(parsed_df, "line", "status")) == BEHAVIOR_LINES
    assert collect_sorted(filter_accepted(parsed_df))[0] == (1, 7, -2, 3, "PV", 0)


def test_log_timestamps_must_be_zero_padded_and_valid(spark):
    lines_df = create_lines_df(
        spark, (f"192.0.2.1 - - {timestamp} +0900 GET /" for timestamp in LOG_TIMES)
    )
    actual = collect_sorted(parse_lines(lines_df, REQUESTS), "seq", "epoch_s")
    assert [epoch_s for _, epoch_s in actual] == list(LOG_TIMES.values())


def test_parses_log_timestamps_in_given_time_zone(spark):
    lines_df = create_lines_df(spark, ["192.0.2.1 - - 02/01/1970:09:00:00 +0000 GET /"])
    assert collect_sorted(parse_lines(lines_df, REQUESTS, "Asia/Tokyo"), "epoch_s") == [
        (86_400,)
    ]


def test_encoded_events_round_trip(spark):
    encodable_rows = [(1, -5, 2**62, 3, "pv", 0), (2, 1, 2, 3, "", 9)]
    unencodable_rows = [(3, 1, 2, 3, "a,b", 9), (4, 1, 2, 3, "a\nb", 9)]
    events_df = create_df(spark, BEHAVIOR.schema, encodable_rows + unencodable_rows)
    lines_df = events_df.select("seq", encode_line(BEHAVIOR).alias("line"))
    assert (
        collect_sorted(filter_accepted(parse_lines(lines_df, BEHAVIOR)))
        == encodable_rows
    )
    assert collect_sorted(lines_df.filter(col("line").isNull()), "seq") == [(3,), (4,)]


@pytest.mark.parametrize(
    "bits, multiplier", [(2**29, 61), (1000, 7), (2**52, 2**31 - 1)]
)
def test_bitmap_slots_match_polynomial_string_hash(spark, bits, multiplier):
    user_ids = sorted([0, 9, 10, -1, -10, 5_046_824_905, 2**63 - 1, -(2**63)])
    users_df = create_df(spark, "id bigint", [(user_id,) for user_id in user_ids])
    assert collect_sorted(
        users_df.withColumn("slot", bitmap_slot("id", bits, multiplier))
    ) == [
        (
            user_id,
            reduce(lambda acc, char: acc * multiplier + ord(char), str(user_id), 0)
            % bits,
        )
        for user_id in user_ids
    ]


def test_text_lines_are_numbered_in_order_across_splits(spark, tmp_path):
    lines = [f"line {i}" for i in range(300)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:200]) + "\n")
    (tmp_path / "b.txt").write_text("\n".join(lines[200:]))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert collect_sorted(read_lines(spark, f"text:{tmp_path}")) == list(
            enumerate(lines, start=1)
        )


def test_parses_kafka_url_into_connector_options():
    topic = Topic.at("kafka://one.example:9092,two.example:9092/behavior?group=ranking")
    assert topic.reader_options(from_latest=True, batch_rows=500) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "behavior",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
        "kafka.group.id": "ranking",
    }
    assert topic.writer_options()["topic"] == "behavior"
    with pytest.raises(ValueError):
        Topic.at("kafka://one.example:9092")


def test_kafka_records_preserve_order_within_partition(spark):
    rows = [(0, 1, "c"), (1, 0, "b"), (0, 0, "a")]
    records_df = create_df(spark, "partition int, offset bigint, value string", rows)
    lines_df = records_as_lines(
        records_df.withColumn("value", col("value").cast("binary"))
    )
    assert [line for _, line in collect_sorted(lines_df)] == ["a", "b", "c"]


def test_raises_when_partition_id_is_too_large_to_encode_in_seq(spark):
    records_df = create_df(
        spark,
        "partition int, offset bigint, value string",
        [(MAX_TOPIC_PARTITIONS, 0, "")],
    )
    with pytest.raises(Exception, match="at most"):
        records_as_lines(records_df).collect()
