"""Removal effects in an absorbing Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, try_divide, when

from shoptide.session import materialize, materialize_with_metrics, release_materialized

CONVERGENCE_TOLERANCE = 1e-15


def removal_effects(transitions: DataFrame, start: str, goal: str) -> DataFrame:
    """Return ``(state, base_rate, rate_without, removal_effect)`` for each intermediate state.

    ``transitions`` holds distinct ``(source, target, cnt)`` rows counted over completed journeys.
    A target that is never a source is an absorbing state. ``base_rate`` is the probability of
    reaching ``goal`` from ``start``, and ``rate_without`` is the same probability if entering the
    state ends the journey without converting.

    Removing a state lowers the rate by the probability of reaching it times the probability of
    converting from it. Both derive from the expected visits, so one computation covers all states.
    """
    transitions = materialize(transitions)
    totals = materialize(transitions.groupBy("source").agg(F.sum("cnt").alias("total")))
    transition_probs = transitions.join(totals, "source").select(
        "source", "target", (col("cnt") / col("total")).alias("value")
    )
    identity = totals.select(
        "source", col("source").alias("target"), lit(1.0).alias("value")
    )
    transient_probs = transition_probs.join(identity.select("target"), "target").select(
        *identity.columns
    )
    visits = _expected_visits(identity, transient_probs)

    success_probs = _multiply_matrices(
        visits, transition_probs.filter(col("target") == goal)
    )
    vectors = [
        _to_state_vector(visits.filter(col("source") == start), "target", "from_start"),
        _to_state_vector(
            visits.filter(col("source") == col("target")), "source", "from_itself"
        ),
        _to_state_vector(success_probs, "source", "success"),
    ]
    states, metrics = materialize_with_metrics(
        vectors[0]
        .join(vectors[1], "state")
        .join(vectors[2], "state", "left")
        .fillna(0.0),
        base=F.max(when(col("state") == start, col("success"))),
    )
    base_rate = lit(metrics["base"]).cast("double")
    rate_loss = col("from_start") / col("from_itself") * col("success")
    rate_without = greatest(base_rate - rate_loss, lit(0.0))
    return states.filter(col("state") != start).select(
        "state",
        base_rate.alias("base_rate"),
        rate_without.alias("rate_without"),
        (1 - try_divide(rate_without, base_rate)).alias("removal_effect"),
    )


def _expected_visits(identity: DataFrame, transient_probs: DataFrame) -> DataFrame:
    """Compute the fundamental matrix: the expected visits to each target from each source.

    This is the sum of all powers of ``transient_probs``. Repeated squaring doubles the path length
    covered by each iteration, so only a few iterations are needed.
    """
    visits, remaining_mass = identity, 1.0
    while remaining_mass > CONVERGENCE_TOLERANCE:
        previous_matrices = visits, transient_probs
        visits = materialize(
            _sum_entries(visits.union(_multiply_matrices(visits, transient_probs)))
        )
        transient_probs, metrics = materialize_with_metrics(
            _multiply_matrices(transient_probs, transient_probs), mass=F.sum("value")
        )
        remaining_mass = metrics["mass"] or 0.0
        release_materialized(*previous_matrices)
    return visits


def _multiply_matrices(left: DataFrame, right: DataFrame) -> DataFrame:
    paths = left.toDF("source", "via", "first").join(
        right.toDF("via", "target", "second"), "via"
    )
    return _sum_entries(paths.withColumn("value", col("first") * col("second")))


def _sum_entries(entries: DataFrame) -> DataFrame:
    return entries.groupBy("source", "target").agg(F.sum("value").alias("value"))


def _to_state_vector(entries: DataFrame, state_col: str, output_col: str) -> DataFrame:
    return entries.select(col(state_col).alias("state"), col("value").alias(output_col))
