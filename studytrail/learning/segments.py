"""Segment students by their response rates to the activities they are sent."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, array_position, avg, col, count

from studytrail.functions.columns import flag
from studytrail.learning.classifier import assemble_features
from studytrail.models.marts import outcome_conditions
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import (
    checkpoint,
    materialize,
    materialize_and_measure,
    run_concurrently,
)

# Maps each rate column to the outcome it averages over a student's activities.
_RATES = {
    "reply_rate": "replied",
    "watch_rate": "watched_through",
    "quiz_rate": "quiz_completed",
    "project_rate": "project_submitted",
}

_POINTS_PER_TASK = 1_000_000


def compute_response_rates(
    engagement: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each student's response rates over the activities that reached them."""
    conditions = outcome_conditions(rules)
    return (
        engagement.where(conditions["reached"])
        .groupBy("student_id")
        .agg(
            *(
                avg(flag(conditions[outcome])).alias(rate)
                for rate, outcome in _RATES.items()
            )
        )
    )


def segment_students(
    rates: DataFrame, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add a k-means ``segment`` column, numbered from least to most engaged.

    Many students have identical rates, so points are deduplicated and weighted by their count.
    """
    students = materialize(rates)
    points, metrics = materialize_and_measure(
        students.groupBy(*_RATES).count(), points=count("*")
    )
    if metrics["points"] <= num_segments:
        centroids = points.drop("count").collect()
    else:
        centroids = _fit_best_centroids(
            points, 2 + metrics["points"] // _POINTS_PER_TASK, num_segments, num_runs
        )
    distances = array(
        *(
            sum(
                (col(rate) - float(value)) ** 2 for rate, value in zip(_RATES, centroid)
            )
            for centroid in sorted(
                centroids, key=lambda centroid: (sum(centroid), *centroid)
            )
        )
    )
    nearest_index = array_position(distances, array_min(distances).cast("double")) - 1
    return students.withColumn("segment", nearest_index.cast("int"))


def _fit_best_centroids(
    points: DataFrame, num_partitions: int, num_segments: int, num_runs: int
) -> list:
    """Fit k-means with several seeds and return the centroids of the lowest-cost model.

    Points are partitioned and sorted by value only, so each run is reproducible on any cluster.
    """
    partitioned = points.repartition(num_partitions, *_RATES).sortWithinPartitions(
        *_RATES
    )
    vectors = checkpoint(
        partitioned.select(assemble_features([col(rate) for rate in _RATES]), "count")
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, weightCol="count"
        ).fit(vectors)

    models = run_concurrently(points.sparkSession, fit_kmeans, range(num_runs))
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    return best_model.clusterCenters()
