"""Train and evaluate a binary classifier using a time-based train/test split."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, count_if, lit

from studytrail.session import materialize_and_measure

# Models are trained on data at least this many days old and evaluated on the rest.
HELD_OUT_DAYS = 28

# Floating-point sums vary with task completion order; rounding keeps results reproducible.
_DECIMALS = 6

_MAX_ITERATIONS = 1000


class EvaluationResult(NamedTuple):
    """Predictions for held-out examples and their evaluation metrics."""

    rows: DataFrame
    quality: dict[str, float | None]


def assemble_features(columns: Sequence[Column]) -> Column:
    """Build the ``features`` vector for ``fit_and_predict``, replacing nulls with 0."""
    imputed_columns = (coalesce(column.cast("double"), lit(0.0)) for column in columns)
    return array_to_vector(array(*imputed_columns)).alias("features")


def fit_and_predict(examples_df: DataFrame, penalty: float = 0.01) -> DataFrame:
    """Fit a logistic regression on the ``is_past`` rows and return the rest with ``probability``.

    The input also needs ``features`` and a ``label`` of 0 or 1. If the training set lacks either
    class, no model is fitted and every prediction is the smoothed training base rate.
    """
    is_past, label = col("is_past"), col("label")
    examples_df, train_counts = materialize_and_measure(
        examples_df,
        examples=count_if(is_past),
        positives=count_if(is_past & (label == 1)),
    )
    held_out_df = examples_df.where(~is_past).drop("is_past")
    output_columns = held_out_df.drop("features").columns
    probability = lit((train_counts["positives"] + 1) / (train_counts["examples"] + 2))
    if 0 < train_counts["positives"] < train_counts["examples"]:
        estimator = LogisticRegression(
            regParam=penalty, maxIter=_MAX_ITERATIONS, tol=1e-4
        )
        model = estimator.fit(examples_df.where(is_past))
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            raise ArithmeticError(
                f"the fit did not converge in {_MAX_ITERATIONS} steps"
            )
        held_out_df = model.transform(held_out_df)
        probability = vector_to_array("probability")[1]
    return held_out_df.select(
        *output_columns, F.round(probability, _DECIMALS).alias("probability")
    )


def evaluate(predictions_df: DataFrame) -> EvaluationResult:
    """Compute evaluation metrics for ``probability`` against ``label``."""
    label = col("label")
    materialized_df, metrics = materialize_and_measure(
        predictions_df,
        examples=count("*"),
        positive_share=avg(label),
        brier_score=avg((col("probability") - label) ** 2),
    )
    has_both_labels = 0 < (metrics["positive_share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = evaluator.evaluate(materialized_df) if has_both_labels else None
    return EvaluationResult(materialized_df, {**metrics, "area_under_roc": auc})
