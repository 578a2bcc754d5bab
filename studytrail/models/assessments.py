"""Quiz and project status per student and activity, derived from attributed assessment events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when

from studytrail.functions.columns import flag
from studytrail.functions.sql import sql_transform
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY

# Assessment types reported in the marts.
MART_ASSESSMENT_TYPES = ("quiz", "project")


def _event_ts_for_type(event_type: str) -> Column:
    return when(col("event_type") == event_type, col("event_ts"))


def state_by_type(events: DataFrame) -> DataFrame:
    """Return first start, last completion and last scoring times per student, activity and type."""
    return (
        events.groupBy(*STUDENT_ACTIVITY_KEY, "assessment_type")
        .agg(
            F.min(_event_ts_for_type("started")).alias("started_ts"),
            F.max(_event_ts_for_type("completed")).alias("completed_ts"),
            F.max(_event_ts_for_type("scored")).alias("latest_scored_ts"),
        )
        .withColumn("is_started", flag(col("started_ts").isNotNull()))
        .withColumn("is_completed", flag(col("completed_ts").isNotNull()))
    )


def latest_scores(events: DataFrame) -> DataFrame:
    """Return the latest scores after retakes and regrades, even if earlier scores were higher."""
    score_struct = struct(col("event_ts").alias("scored_ts"), "score", "max_score")
    return (
        events.where(col("event_type") == "scored")
        .groupBy(*STUDENT_ACTIVITY_KEY, "assessment_type")
        .agg(F.max(score_struct).alias("latest"), count("*").alias("times_scored"))
        .select(*STUDENT_ACTIVITY_KEY, "assessment_type", "latest.*", "times_scored")
    )


def score_percentage() -> Column:
    """Return ``score`` as a percentage of ``max_score``, or null if either is invalid."""
    score = col("score")
    max_score = col("max_score")
    is_valid = (
        (max_score > 0) & (max_score < float("inf")) & score.between(0, max_score)
    )
    return when(is_valid, try_divide(100 * score, max_score)).alias("percent")


def latest_percentages(events: DataFrame, *assessment_types: str) -> DataFrame:
    """Return the latest ``percent`` scores for ``assessment_types``, skipping null activity ids."""
    predicate = col("activity_id").isNotNull() & col("assessment_type").isin(
        *assessment_types
    )
    latest = latest_scores(events.where(predicate))
    return latest.select(*STUDENT_ACTIVITY_KEY, "assessment_type", score_percentage())


def _signal_aggregates_sql(kind: str) -> str:
    def filter_sql(event_type: str) -> str:
        return (
            f"FILTER (WHERE assessment_type = '{kind}' AND event_type = '{event_type}')"
        )

    def has_event_sql(event_type: str) -> str:
        return f"max(int(event_type <=> '{event_type}')) FILTER (WHERE assessment_type = '{kind}')"

    latest_score = f"max(struct(event_ts, score, max_score)) {filter_sql('scored')}"
    return f"""
        min(event_ts) {filter_sql("started")} AS {kind}_started_ts,
        max(event_ts) {filter_sql("completed")} AS {kind}_completed_ts,
        {has_event_sql("started")} AS {kind}_is_started,
        {has_event_sql("completed")} AS {kind}_is_completed,
        if(activity_id IS NULL, NULL, ({latest_score}).score) AS {kind}_score,
        if(activity_id IS NULL, NULL, ({latest_score}).max_score) AS {kind}_max_score"""


@sql_transform
def assessment_signals(events: str) -> str:
    """Pivot quiz and project signals into one row per student and activity.

    A flag is null if there are no events for that assessment type, and 0 if there are only other
    event types. Scores that cannot be attributed to an activity are null.
    """
    return f"""
        SELECT student_id, activity_id, {", ".join(map(_signal_aggregates_sql, MART_ASSESSMENT_TYPES))}
        FROM {events}
        GROUP BY student_id, activity_id"""
