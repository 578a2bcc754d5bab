"""Jointly estimate student ability and quiz difficulty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from studytrail.functions.columns import all_not_null, union_by_name
from studytrail.models.assessments import latest_percentages
from studytrail.operators.joins import null_safe_join
from studytrail.operators.linear import solve_conjugate_gradient
from studytrail.operators.neighbours import with_aggregates
from studytrail.operators.skew import infer_slicing, repartition_by_student
from studytrail.session import materialize, materialize_and_measure
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY


def estimate_ability_and_difficulty(
    assessments_df: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Return the raw and adjusted mean quiz score for each student and activity.

    A score is modelled as the global mean plus a student effect plus an activity effect, fitted by
    least squares with a ridge ``penalty``. Given the activity effects, each student effect has a
    closed form over that student's scores. Only the activity effects are therefore solved for, and
    each solver iteration is one pass over the scores.
    """
    percent = col("percent")
    valid_df = latest_percentages(assessments_df, "quiz").where(all_not_null("percent"))
    scores_df, stats = materialize_and_measure(
        valid_df.select(*STUDENT_ACTIVITY_KEY, percent), mean=avg(percent)
    )
    global_mean = stats["mean"] or 0.0
    activity_effects_df = _fit_activity_effects(
        scores_df.withColumn("excess", percent - global_mean), penalty
    )
    aggregates = [count("*").alias("score_count"), avg(percent).alias("raw_percent")]
    effect_by_kind = {
        "student": F.sum(percent - global_mean - col("value")) / (count("*") + penalty),
        "activity": F.max("value"),
    }
    fitted_df = null_safe_join(scores_df, activity_effects_df, ["activity_id"])
    return union_by_name(
        fitted_df.groupBy(
            lit(kind).alias("kind"), col(f"{kind}_id").alias("entity_id")
        ).agg(*aggregates, (global_mean + effect).alias("adjusted_percent"))
        for kind, effect in effect_by_kind.items()
    )


def _fit_activity_effects(scores_df: DataFrame, penalty: float) -> DataFrame:
    """Solve for activity effects, caching scores by student to avoid reshuffling each iteration."""
    slicing = infer_slicing(scores_df)
    cached_df = (
        repartition_by_student(scores_df, slicing)
        .sortWithinPartitions("student_id")
        .cache()
    )

    def subtract_student_effect(
        df: DataFrame, value_column: str, alias: str
    ) -> DataFrame:
        """Return the residual of ``value_column`` after removing each student's effect."""
        aggregates = {"total": F.sum(value_column), "scores": count("*")}
        residual = col(value_column) - col("total") / (col("scores") + penalty)
        with_totals_df = with_aggregates(
            df, ["student_id"], aggregates, slicing=slicing
        )
        return with_totals_df.select("activity_id", residual.alias(alias))

    def matvec(vector_df: DataFrame) -> DataFrame:
        joined_df = null_safe_join(cached_df, vector_df, ["activity_id"])
        ridge_term_df = vector_df.select(
            "activity_id", (penalty * col("direction")).alias("product")
        )
        return union_by_name(
            [ridge_term_df, subtract_student_effect(joined_df, "direction", "product")]
        )

    try:
        equations_df = materialize(
            subtract_student_effect(cached_df, "excess", "target")
            .groupBy("activity_id")
            .agg(F.sum("target").alias("target"), (count("*") + penalty).alias("scale"))
        )
        return solve_conjugate_gradient(equations_df, "activity_id", matvec)
    finally:
        cached_df.unpersist()
