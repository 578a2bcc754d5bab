"""Predict, when an activity is first sent, whether the student will complete its quiz."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    hour,
    ifnull,
    lag,
    lit,
    log,
    log1p,
    weekday,
)

from studytrail.functions.columns import flag, all_not_null
from studytrail.functions.times import days, time_literal
from studytrail.learning.classifier import (
    HELD_OUT_DAYS,
    EvaluationResult,
    assemble_features,
    evaluate,
    fit_and_predict,
)
from studytrail.models.signals import prompted_signals
from studytrail.operators.joins import null_safe_join
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import materialize
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs

# Lookback for recent performance, counting only days on which the student was sent a new activity.
_RECENT_DAYS = 3


def with_prior_performance(
    prompted_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add each student's performance on activities sent on earlier days to ``prompted_signals``.

    Those activity windows close no later than the current one opens, so no future data leaks in.
    History is aggregated daily, which limits even a high-volume account to one row per day.
    """
    counts = {
        "prompts": F.count("*"),
        "watched": count_if(col("video_max_progress") > rules.watched_above),
        "quizzes": F.count("quiz_completed_ts"),
    }
    student_window = Window.partitionBy("student_id").orderBy("day")
    lookback_windows = {
        "earlier": student_window.rowsBetween(Window.unboundedPreceding, -1),
        "recent": student_window.rowsBetween(-_RECENT_DAYS, -1),
    }
    dated_df = prompted_df.withColumn("day", col("first_prompt_ts").cast("date"))
    history_df = (
        dated_df.groupBy("student_id", "day")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .select(
            "student_id",
            "day",
            datediff("day", lag("day").over(student_window)).alias("days_since_prompt"),
            *(
                coalesce(F.sum(name).over(window), lit(0)).alias(f"{prefix}_{name}")
                for prefix, window in lookback_windows.items()
                for name in counts
            ),
        )
    )
    return null_safe_join(dated_df, history_df, ["student_id", "day"])


def _compute_activity_history(logs: Logs, rules: Rules) -> DataFrame:
    """For each activity and day, count the prompts and quiz completions on all earlier days."""
    is_prompt = expr(rules.is_prompt)
    is_quiz_completion = (col("assessment_type") == "quiz") & (
        col("event_type") == "completed"
    )
    prior_days_window = (
        Window.partitionBy("activity_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        logs.with_times()
        .stacked()
        .where(
            (is_prompt | is_quiz_completion)
            & all_not_null("activity_id", "happened_at")
        )
        .groupBy("activity_id", col("happened_at").cast("date").alias("day"))
        .agg(
            count_if(is_prompt).alias("prompts"),
            count_if(is_quiz_completion).alias("quizzes"),
        )
        .select(
            "activity_id",
            "day",
            F.sum("prompts").over(prior_days_window).alias("activity_prompts"),
            F.sum("quizzes").over(prior_days_window).alias("activity_quizzes"),
        )
    )


def build_quiz_examples(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the ``label`` and point-in-time ``features`` of each prompted student-activity pair."""
    first_prompt_ts = col("first_prompt_ts")
    required_columns = [
        *STUDENT_ACTIVITY_KEY,
        first_prompt_ts,
        "video_max_progress",
        "quiz_completed_ts",
    ]
    prompted_df = materialize(prompted_signals(logs, rules).select(required_columns))

    def compute_log_rate(prefix: str, metric: str) -> Column:
        successes, trials = (
            ifnull(f"{prefix}_{name}", lit(0)) for name in (metric, "prompts")
        )
        return log((successes + 0.5) / (trials + 2))

    features = [
        *(compute_log_rate(prefix, "watched") for prefix in ("earlier", "recent")),
        *(
            compute_log_rate(prefix, "quizzes")
            for prefix in ("earlier", "recent", "activity")
        ),
        *map(log1p, ("earlier_prompts", "activity_prompts", "days_since_prompt")),
        weekday(first_prompt_ts) >= 5,
        hour(first_prompt_ts),
    ]
    enriched_df = null_safe_join(
        with_prior_performance(prompted_df, rules),
        _compute_activity_history(logs, rules),
        ["activity_id", "day"],
    )
    label = flag(all_not_null("quiz_completed_ts")).alias("label")
    return enriched_df.select(
        *STUDENT_ACTIVITY_KEY,
        first_prompt_ts.alias("window_start_ts"),
        label,
        assemble_features(features),
    )


def predict_quiz_completion(
    logs: Logs, rules: Rules = DEFAULT_RULES
) -> EvaluationResult:
    """Train on activity windows that opened over four weeks ago and evaluate on later ones."""
    is_past = col("window_start_ts") < time_literal(logs.latest_load()) - days(
        HELD_OUT_DAYS
    )
    return evaluate(
        fit_and_predict(build_quiz_examples(logs, rules).withColumn("is_past", is_past))
    )
