"""Predict which recently active students will be inactive for the next four weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log,
    log1p,
    when,
)

from studytrail.functions.columns import flag, all_not_null, union_by_name
from studytrail.functions.times import (
    days,
    parse_timestamp,
    time_literal,
    whole_days_between,
)
from studytrail.learning.classifier import (
    HELD_OUT_DAYS,
    EvaluationResult,
    assemble_features,
    evaluate,
    fit_and_predict,
)
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.tables import Logs
from studytrail.students.roster import deduplicate_roster
from studytrail.students.timeline import extract_action_rows

# Training snapshot offsets, in days before the cutoff; far enough back for labels to be known.
_TRAINING_OFFSET_DAYS = tuple(HELD_OUT_DAYS + 7 * weeks for weeks in range(4))


def predict_dropout(logs: Logs, rules: Rules = DEFAULT_RULES) -> EvaluationResult:
    """Score dropout risk as of four weeks ago and evaluate it against the observed outcomes."""
    cutoff = time_literal(logs.latest_load()) - days(HELD_OUT_DAYS)
    return evaluate(fit_and_predict(_build_examples(logs, cutoff, rules)))


def build_dropout_watchlist(
    logs: Logs, roster_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Score dropout risk as of the latest load, so that schools can intervene in time."""
    predictions_df = fit_and_predict(
        _build_examples(logs, time_literal(logs.latest_load()), rules)
    )
    enriched_df = predictions_df.join(
        deduplicate_roster(roster_df), "student_id", "left"
    )
    return enriched_df.select("student_id", "school_id", "grade", "probability")


def _build_examples(logs: Logs, cutoff: Column, rules: Rules) -> DataFrame:
    """Build training rows and scoring rows for students active in the four weeks before ``cutoff``.

    Training rows apply the same definitions at earlier snapshots, so neither the features nor the
    training labels leak data from after the cutoff.
    """
    age = col("age")
    acted = col("acted")
    prompted = col("prompted")

    def count_days_with(condition: Column, lookback_days: int) -> Column:
        return count_if(condition & age.between(1, lookback_days))

    def count_days_since(condition: Column) -> Column:
        return least(F.min(when(condition & (age > 0), age)), lit(2 * HELD_OUT_DAYS))

    features = [
        count_days_since(acted),
        log(count_days_since(acted)),
        log(count_days_since(prompted)),
        *(
            log1p(count_days_with(acted, lookback_days))
            for lookback_days in (7, 14, 28, 56)
        ),
        *(
            log1p(count_days_with(prompted, lookback_days))
            for lookback_days in (7, 14, 28)
        ),
        log1p(count_days_with(col("was_assessed"), 28)),
    ]
    is_retained = bool_or(acted & age.between(1 - HELD_OUT_DAYS, 0))
    return (
        _aggregate_student_days(logs, cutoff, rules)
        # Without repartitioning, each task would hold partial aggregates for nearly every student.
        .repartition("student_id")
        .withColumn("moment", explode(lit([0, *_TRAINING_OFFSET_DAYS])))
        .withColumn("age", age - col("moment"))
        .groupBy("student_id", "moment")
        .agg(
            flag(~is_retained).alias("label"),
            assemble_features(features),
            count_days_with(acted, HELD_OUT_DAYS).alias("active_days"),
        )
        .where(col("active_days") > 0)
        .select("student_id", "label", "features", (col("moment") > 0).alias("is_past"))
    )


def _aggregate_student_days(logs: Logs, cutoff: Column, rules: Rules) -> DataFrame:
    """Aggregate events into daily flags per student; the day before the cutoff has ``age`` 1."""
    prompts_df = logs.messages.where(rules.is_prompt).select(
        "student_id",
        parse_timestamp("message_ts").alias("action_ts"),
        lit("prompt").alias("source"),
    )
    age = -whole_days_between(cutoff, col("action_ts"))
    source = col("source")
    return (
        union_by_name([extract_action_rows(logs), prompts_df])
        .where(all_not_null("student_id", "action_ts"))
        .groupBy("student_id", greatest(age, lit(1 - HELD_OUT_DAYS)).alias("age"))
        .agg(
            bool_or(source != "prompt").alias("acted"),
            bool_or(source == "prompt").alias("prompted"),
            bool_or(source == "assessment").alias("was_assessed"),
        )
    )
