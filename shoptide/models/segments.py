"""User segmentation by view, cart, favourite and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, lit, log1p

from shoptide.operators.rows import filter_not_null
from shoptide.plans.behavior import BEHAVIOR_COUNT_COLUMNS, behavior_counts
from shoptide.session import materialize, materialize_with_count


def user_segments(events: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Return each user's four behaviour counts and ``segment``, using k-means on the log counts.

    Segments are numbered from least to most active. Users with identical counts are clustered as
    one weighted point, so the iterations run over far fewer rows than there are users.
    """
    count_cols = list(BEHAVIOR_COUNT_COLUMNS.values())
    valid_events = filter_not_null(events, "user_id", "epoch_s")
    users = materialize(valid_events.groupBy("user_id").agg(*behavior_counts()))
    features = [log1p(name) for name in count_cols]
    points, point_count = materialize_with_count(
        users.groupBy(*count_cols)
        .count()
        .withColumn("features", array_to_vector(array(*features)))
    )
    if point_count < 2:
        return users.withColumn("segment", lit(0))
    model = KMeans(
        k=num_segments, weightCol="count", maxIter=100, tol=1e-2, seed=seed
    ).fit(points)
    distances = array(
        *(
            sum(
                (feature - float(coordinate)) ** 2
                for feature, coordinate in zip(features, centroid)
            )
            for centroid in sorted(model.clusterCenters(), key=sum)
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return users.withColumn("segment", nearest_cluster.cast("int"))
