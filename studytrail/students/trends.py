"""Weekly engagement trends by grade and by school."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    explode,
    lit,
    product,
    sequence,
    sqrt,
    unix_date,
    when,
)

from studytrail.functions.columns import all_not_null
from studytrail.functions.times import week_start
from studytrail.models.marts import outcome_conditions
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import materialize_and_measure
from studytrail.students.roster import deduplicate_roster

_BASELINE_DAYS = 28

# A drop of more than this many standard errors is considered statistically significant.
_ALERT_THRESHOLD = 3


def estimate_survival(
    actions: DataFrame, roster: DataFrame, inactive_weeks: int = 4
) -> DataFrame:
    """Estimate Kaplan-Meier survival per grade: the share of students retained beyond week n.

    Students inactive for at least ``inactive_weeks`` weeks count as churned in their last active
    week. The others may still return, so they are right-censored at their last active week.
    """
    spans, metrics = materialize_and_measure(
        actions.groupBy("student_id")
        .agg(F.min("action_ts").alias("first"), F.max("action_ts").alias("last"))
        .join(deduplicate_roster(roster), "student_id", "left")
        .groupBy(
            "grade",
            week_start("first").alias("first"),
            week_start("last").alias("last"),
        )
        .count(),
        week=F.max("last"),
    )
    duration_weeks = (datediff("last", "first") / 7).cast("int")
    has_churned = datediff(lit(metrics["week"]), "last") >= 7 * inactive_weeks
    churn_count = when(
        has_churned & (col("week_offset") == duration_weeks), col("count")
    ).otherwise(0)
    cumulative_window = Window.partitionBy("grade").orderBy("week_offset")
    conditional_survival = 1 - col("students_left") / col("students_at_risk")
    return (
        spans.withColumn("week_offset", explode(sequence(lit(0), duration_weeks)))
        .groupBy("grade", "week_offset")
        .agg(
            F.sum("count").alias("students_at_risk"),
            F.sum(churn_count).alias("students_left"),
        )
        .withColumn("survival", product(conditional_survival).over(cumulative_window))
    )


def compute_school_weekly_trend(
    engagement: DataFrame, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute watch rates by school and prompt week, flagging those far below the prior 4 weeks."""
    student_schools = deduplicate_roster(roster).where(all_not_null("school_id"))
    baseline_window = (
        Window.partitionBy("school_id")
        .orderBy(unix_date("prompt_week"))
        .rangeBetween(-_BASELINE_DAYS, -1)
    )
    sent = col("pairs_prompted")
    watched = col("pairs_watched")
    baseline_sent = F.sum(sent).over(baseline_window)
    baseline_watched = F.sum(watched).over(baseline_window)
    pooled_rate = (watched + baseline_watched) / (sent + baseline_sent)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / sent + 1 / baseline_sent)
    )
    rate_drop = col("usual_watch_rate") - col("watch_rate")
    return (
        engagement.groupBy(
            "student_id", week_start("window_start_ts").alias("prompt_week")
        )
        .agg(
            count("*").alias("sent"),
            count_if(outcome_conditions(rules)["watched"]).alias("watched"),
        )
        .join(student_schools, "student_id")
        .groupBy("school_id", "prompt_week")
        .agg(
            count("*").alias("students"),
            F.sum("sent").alias("pairs_prompted"),
            F.sum("watched").alias("pairs_watched"),
        )
        .withColumn("watch_rate", watched / sent)
        .withColumn("usual_watch_rate", baseline_watched / baseline_sent)
        .withColumn(
            "has_dropped",
            (rate_drop > _ALERT_THRESHOLD * standard_error).eqNullSafe(True),
        )
    )
