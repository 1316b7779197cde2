"""Access log analysis: top URLs, traffic by site section and crawler detection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    greatest,
    least,
    lit,
    min_by,
    stack,
    struct,
)

from shoptide.functions.text import is_non_empty, url_path, url_section
from shoptide.functions.time import HOUR, MINUTE, window_end
from shoptide.operators.grouping import aggregate_by_window
from shoptide.operators.ranking import format_ranking_report, window_top_n
from shoptide.operators.skew import salted_join
from shoptide.operators.sliding import SlidingWindows, add_up_spans, count_spans
from shoptide.operators.timeline import Timeline
from shoptide.session import materialize, materialize_with_count, materialize_result

URL_WINDOWS = SlidingWindows(size=10 * MINUTE, slide=5)
TOP_URLS = 5

# On live input, a window first fires after the watermark delay, then accepts late events until
# the allowed lateness expires.
WATERMARK_DELAY_SECONDS = 10
ALLOWED_LATENESS_SECONDS = 60


def rank_hot_urls(
    requests: DataFrame, windows: SlidingWindows = URL_WINDOWS, top_n: int = TOP_URLS
) -> DataFrame:
    """Return the most requested URLs per sliding window as ``(window_end, rank, url, cnt)``."""
    return window_top_n(
        materialize(count_spans(requests, ["url"], windows)), "url", windows, top_n
    )


def url_report(ranking: DataFrame) -> DataFrame:
    """Format a URL ranking as one text report per window."""
    return format_ranking_report(ranking, "url", label="url", unit="requests")


def rank_hot_urls_with_lateness(
    requests: DataFrame,
    windows: SlidingWindows = URL_WINDOWS,
    top_n: int = TOP_URLS,
    watermark_delay: int = WATERMARK_DELAY_SECONDS,
    allowed_lateness: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Return each window's final URL ranking, excluding requests that arrive after it closes.

    A window closes at its end plus ``watermark_delay`` and ``allowed_lateness``. A request's
    ``clock`` is the maximum event time seen on arrival. ``late_cnt`` is the part of ``cnt`` that
    arrived after the window's end plus ``watermark_delay``, and so updated an earlier result.
    """
    projected = materialize(requests.select("seq", "epoch_s", "url"))
    with_clock = (
        Timeline.of(projected, [], ["seq"]).running_max("clock", col("epoch_s")).rows
    )
    first_end, stop_end = windows.span()

    def first_open_window_end(delay: int) -> Column:
        earliest_open_end = window_end(col("clock") - delay, windows.slide)
        return least(stop_end, greatest(first_end, earliest_open_end))

    counts = with_clock.groupBy(
        "url",
        first_open_window_end(watermark_delay + allowed_lateness).alias("taken_from"),
        first_open_window_end(watermark_delay).alias("on_time_from"),
        stop_end,
    ).agg(count("*").alias("cnt"))
    late_and_on_time_spans = stack(
        lit(2),
        *("taken_from", "on_time_from", "cnt"),
        *("on_time_from", "stop_end", lit(0).cast("long")),
    )
    spans = counts.select(
        "url", "cnt", late_and_on_time_spans.alias("first_end", "stop_end", "late_cnt")
    )
    return window_top_n(materialize(spans), "url", windows, top_n, also=["late_cnt"])


def compute_section_traffic(requests: DataFrame, window_size: int = HOUR) -> DataFrame:
    """Count requests, distinct IPs and distinct paths per window and site section."""
    return aggregate_by_window(
        requests.withColumn("path", url_path("url")).withColumn(
            "section", url_section("path")
        ),
        ["section"],
        window_size,
        count("*").alias("requests"),
        count_distinct("ip").alias("addresses"),
        count_distinct("path").alias("paths"),
    )


def detect_crawler_ips(
    requests: DataFrame, limit: int = 60, period: int = MINUTE
) -> DataFrame:
    """Find IPs that sent more than ``limit`` requests in any window of ``period`` seconds."""
    windows = SlidingWindows(period, slide=1)
    candidate_requests = materialize_result(
        _filter_candidate_crawler_requests, requests, limit, period
    )
    rates = add_up_spans(
        count_spans(candidate_requests, ["ip"], windows), ["ip"], windows
    )
    # The rate only increases on a new request, which must fall in that window's last second.
    earliest_peak = min_by(col("first_end") - 1, struct(-col("cnt"), "first_end"))
    peaks = (
        rates.filter(col("cnt") > limit)
        .groupBy("ip")
        .agg(F.max("cnt").alias("peak_requests"), earliest_peak.alias("peak_s"))
    )
    totals = candidate_requests.groupBy("ip").agg(
        count("*").alias("requests"), count_distinct("url").alias("urls")
    )
    return peaks.join(totals, "ip")


def _filter_candidate_crawler_requests(
    requests: DataFrame, limit: int, period: int
) -> DataFrame:
    """Return all requests from IPs that may have exceeded ``limit`` within ``period`` seconds.

    Any ``period``-second interval overlaps at most two tumbling windows of that size, so a crawler
    must exceed half the limit in one of them. IPs are hashed to keep the key small regardless of
    string length. Hash collisions can cause false positives, but never false negatives.
    """
    requests_with_ip = materialize(
        requests.filter(is_non_empty("ip")).select("ip", "epoch_s", "url")
    )
    hashed = requests_with_ip.withColumn("ip_hash", F.hash("ip"))
    counts = hashed.groupBy("ip_hash", window_end("epoch_s", period)).count()
    candidate_hashes, num_candidates = materialize_with_count(
        counts.filter(col("count") > limit / 2).select("ip_hash").distinct()
    )
    return salted_join(
        hashed, candidate_hashes, ["ip_hash"], "left_semi", lookup_rows=num_candidates
    ).drop("ip_hash")
