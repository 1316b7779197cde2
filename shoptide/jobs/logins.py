"""Jobs that raise alerts on failed logins. Each writes to the ``alerts`` table."""

from pyspark.sql import SparkSession

from shoptide.plans.logins import (
    ARRIVAL_GAP,
    PATTERN_GAP,
    burst_alerts,
    is_failed_login,
    pair_alerts,
)
from shoptide.sources.feeds import LOGINS
from shoptide.sources.outputs import Outputs
from shoptide.streaming import sequences
from shoptide.streaming.job import DEFAULT_RUN_CONFIG, Run, StreamJob

# Allowed lateness for live login events, in seconds.
LOGIN_WATERMARK_DELAY = 5


def login_fail_pairs(
    spark: SparkSession,
    source: str,
    output: str,
    gap: int = ARRIVAL_GAP,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Alert immediately on two consecutive failed logins by a user, in arrival order.

    The second failure must be less than ``gap`` seconds after the first.
    """
    job = StreamJob(spark, output, run)
    logins = job.lines(source, LOGINS)
    pairs = sequences.match_adjacent_arrivals(
        logins, ["user_id"], is_failed_login(), is_failed_login(), gap
    )
    job.write_steps(pairs.then(pair_alerts), "alerts")
    return job.execute()


def login_fail_pattern(
    spark: SparkSession,
    source: str,
    output: str,
    within: int = PATTERN_GAP,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Alert on two consecutive failed logins by a user, in event-time order.

    The failures must be less than ``within`` seconds apart.
    """
    job = StreamJob(spark, output, run, live_wait=LOGIN_WATERMARK_DELAY)
    logins = job.watermarked(job.lines(source, LOGINS))
    pairs = sequences.adjacent_pairs(
        logins, ["user_id"], is_failed_login(), is_failed_login(), within
    )
    job.write_steps(pairs.then(pair_alerts), "alerts")
    return job.execute()


def login_fail_bursts(
    spark: SparkSession,
    source: str,
    output: str,
    gap: int = ARRIVAL_GAP,
    min_fails: int = 2,
    run: Run = DEFAULT_RUN_CONFIG,
) -> Outputs:
    """Alert once when a burst of failed logins ends, even if the user sends no further events."""
    job = StreamJob(spark, output, run, live_wait=LOGIN_WATERMARK_DELAY)
    failure_runs = sequences.detect_runs(
        job.watermarked(job.lines(source, LOGINS)), ["user_id"], is_failed_login(), gap
    )
    job.write_steps(failure_runs.then(burst_alerts, min_fails), "alerts")
    return job.execute()
