"""Estimate the uplift from reminders, overall and by student group.

Reminders go to unresponsive students, so a naive treated vs. untreated comparison has a selection
bias that makes them look harmful. Instead, a student-activity pair reminded on the second day after
its prompt is compared with its risk set: the pairs still unresponsive and unreminded at that time.
Controls that are reminded later are censored at that point, as in a Kaplan-Meier estimate. The
comparison is stratified by track record, grade and window length, then pooled with Mantel-Haenszel
weights. The estimate is still observational: it cannot control for why a reminder was sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    expr,
    floor,
    least,
    lit,
    product,
    sqrt,
    try_divide,
    when,
)

from studytrail.functions.columns import first_match, flag, all_not_null
from studytrail.functions.times import days, parse_timestamp, seconds_between
from studytrail.learning.quiz_completion import with_prior_performance
from studytrail.models.attribution import attribute_events
from studytrail.models.signals import learning_steps, prompted_signals
from studytrail.operators.joins import null_safe_join
from studytrail.operators.skew import infer_slicing
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import materialize
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs
from studytrail.students.roster import deduplicate_roster

# Outbound message types that count as reminders; other prompts introduce a next step.
_REMINDER_TYPES = ("text", "video_link")

_STRATUM = ["track_record", "grade", "window_days"]
_OUTCOMES = ["watched", "quiz_completed"]

# An uplift is statistically significant if it is more than this many standard errors above zero.
_Z_CRITICAL = 1.96


def find_unresponsive_pairs(
    logs: Logs, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return pairs with no event or reply on day one and a window that covers all of day two.

    Each row has the pair's stratum, outcomes and follow-up time in ``seconds``. ``ended`` records
    why follow-up stopped: ``acted``, ``reminded``, or ``silent`` through the end of day two.
    """
    start = col("first_prompt_ts")
    second_day = start + days(1)
    third_day = start + days(2)
    prompted = materialize(prompted_signals(logs, rules))
    action_ts = least("event_ts", "reply_ts", third_day)
    reminder_ts = col("reminder_ts")
    end_reason = first_match(
        {"reminded": reminder_ts < action_ts, "acted": action_ts < third_day}, "silent"
    )
    watch_rate = try_divide("earlier_watched", "earlier_prompts")
    track_record = first_match(
        {
            "new": watch_rate.isNull(),
            "watches often": watch_rate >= 0.6,
            "watches sometimes": watch_rate >= 0.25,
        },
        otherwise="watches rarely",
    )
    unresponsive_pairs = (
        with_prior_performance(prompted, rules)
        .join(_get_first_events(logs, prompted), STUDENT_ACTIVITY_KEY, "left")
        .join(
            _get_first_reply_and_reminder(logs.messages, prompted),
            STUDENT_ACTIVITY_KEY,
            "left",
        )
        .where((action_ts >= second_day) & (col("window_end_ts") >= third_day))
        .select(
            *STUDENT_ACTIVITY_KEY,
            track_record.alias("track_record"),
            least(datediff("window_end_ts", start), lit(7)).alias("window_days"),
            end_reason.alias("ended"),
            floor(seconds_between(start, least(action_ts, reminder_ts))).alias(
                "seconds"
            ),
            flag(col("video_max_progress") > rules.watched_above).alias("watched"),
            flag(all_not_null("quiz_completed_ts")).alias("quiz_completed"),
        )
    )
    grades = deduplicate_roster(roster).select("student_id", "grade")
    return null_safe_join(unresponsive_pairs, grades, ["student_id"], "left")


def _get_first_events(logs: Logs, prompted: DataFrame) -> DataFrame:
    """Return the timestamp of the first player, quiz or project event in each window."""
    windows = prompted.selectExpr(
        *STUDENT_ACTIVITY_KEY, "first_prompt_ts AS window_start_ts", "window_end_ts"
    )
    events = learning_steps(logs).select("student_id", "event_ts").distinct()
    attributed = attribute_events(events, windows, slicing=infer_slicing(*logs))
    return attributed.groupBy(STUDENT_ACTIVITY_KEY).agg(
        F.min("event_ts").alias("event_ts")
    )


def _get_first_reply_and_reminder(
    messages: DataFrame, prompted: DataFrame
) -> DataFrame:
    """Return the timestamps of each pair's first reply and of its first reminder after day one."""
    is_reminder = (col("direction") == "outbound") & col("message_type").isin(
        *_REMINDER_TYPES
    )
    is_reply = col("direction") == "inbound"
    sent_ts = col("sent_ts")
    relevant_messages = messages.where(is_reminder | is_reply).withColumn(
        "sent_ts", parse_timestamp("message_ts")
    )
    is_after_first_day = sent_ts >= col("first_prompt_ts") + days(1)
    return (
        null_safe_join(relevant_messages, prompted, STUDENT_ACTIVITY_KEY)
        .groupBy(STUDENT_ACTIVITY_KEY)
        .agg(
            F.min(when(is_reply, sent_ts)).alias("reply_ts"),
            F.min(when(is_reminder & is_after_first_day, sent_ts)).alias("reminder_ts"),
        )
    )


def _compare_in_strata(pairs: DataFrame) -> DataFrame:
    """Compute the observed and counterfactual rates of reminded pairs per stratum and outcome."""

    def build_count_aggs(end_reason: str) -> list[Column]:
        has_reason = col("ended") == end_reason
        successes = count_if(has_reason & (col("success") == 1))
        return [
            count_if(has_reason).alias(end_reason),
            successes.alias(f"{end_reason}_successes"),
        ]

    group_cols = [*_STRATUM, "outcome"]
    preceding_window = (
        Window.partitionBy(group_cols)
        .orderBy("seconds")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    risk_set_window = Window.partitionBy(group_cols).orderBy(desc("seconds"))
    unreminded = expr("acted + silent")
    successes = expr("acted_successes + silent_successes")
    reminded = col("reminded")
    at_risk = col("waiting")
    # On ties, reminders precede actions, so pairs that act in the same second count as controls.
    survival_prob = coalesce(
        product(1 - try_divide("acted", at_risk)).over(preceding_window), lit(1)
    )
    censoring_weight = try_divide("still_silent", at_risk)
    weighted_successes = F.sum(censoring_weight * successes).over(risk_set_window)
    weighted_total = F.sum(censoring_weight * unreminded).over(risk_set_window)
    return (
        pairs.unpivot([*_STRATUM, "ended", "seconds"], _OUTCOMES, "outcome", "success")
        .groupBy(*group_cols, "seconds")
        .agg(
            *build_count_aggs("reminded"),
            *build_count_aggs("acted"),
            *build_count_aggs("silent"),
        )
        .withColumn(
            "waiting", F.sum(unreminded + reminded).over(risk_set_window) - reminded
        )
        .withColumn("still_silent", survival_prob)
        .withColumn("rate_without", try_divide(weighted_successes, weighted_total))
        .withColumn("comparisons", F.sum(unreminded).over(risk_set_window))
        # Require controls that stay unreminded to the end, or only early responders are compared.
        .withColumn("stayers", F.sum("silent").over(risk_set_window))
        .where("reminded > 0 AND stayers > 0")
        .groupBy(group_cols)
        .agg(
            expr("sum(reminded) AS reminded"),
            expr("sum(reminded_successes) / sum(reminded) AS reminded_rate"),
            expr(
                "bigint(round(sum(reminded * comparisons) / sum(reminded))) AS unreminded"
            ),
            expr("sum(reminded * rate_without) / sum(reminded) AS unreminded_rate"),
        )
    )


def estimate_reminder_uplift(pairs: DataFrame) -> DataFrame:
    """Estimate the uplift in each ``find_unresponsive_pairs`` outcome, overall and by group."""

    def rate_variance(arm: str) -> Column:
        # Laplace smoothing avoids zero variance for small samples with identical outcomes.
        rate = (col(arm) * col(f"{arm}_rate") + 1) / (col(arm) + 2)
        return rate * (1 - rate) / col(arm)

    weight = expr("reminded * unreminded / (reminded + unreminded)")

    def weighted_mean(value: Column) -> Column:
        return F.sum(weight * value) / F.sum(weight)

    stack_args = "'total', NULL, 'track_record', track_record, 'grade', string(grade)"
    weighted_variance_sum = F.sum(
        weight**2 * (rate_variance("reminded") + rate_variance("unreminded"))
    )
    return (
        _compare_in_strata(pairs)
        .selectExpr("*", f"stack(3, {stack_args}) AS (level, group_value)")
        .groupBy("level", "group_value", "outcome")
        .agg(
            F.sum("reminded").alias("pairs_reminded"),
            F.sum("unreminded").alias("pairs_not_reminded"),
            weighted_mean(col("unreminded_rate")).alias("rate_without"),
            weighted_mean(col("reminded_rate") - col("unreminded_rate")).alias(
                "uplift"
            ),
            (sqrt(weighted_variance_sum) / F.sum(weight)).alias("standard_error"),
        )
        .withColumn(
            "is_worth_sending", col("uplift") > _Z_CRITICAL * col("standard_error")
        )
    )
