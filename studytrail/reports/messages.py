"""Message reports: prompt topics, reply rates and delays, and unanswered help requests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by, struct

from studytrail.functions.columns import flag, all_not_null
from studytrail.functions.payloads import with_payload_text
from studytrail.functions.times import (
    min_time_bound,
    hours,
    parse_timestamp,
    seconds_between,
)
from studytrail.operators.intervals import join_intervals
from studytrail.operators.neighbours import with_neighbour
from studytrail.operators.ranking import exact_summary_stats
from studytrail.operators.skew import Slicing, repartition_by_student, auto_slicing
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY

# Payload keys that hold the topic: video prompts use "topic", other prompts use "subject".
_TOPIC_KEYS = ("topic", "subject")


def activity_topics(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each activity's most frequent prompt topic and counts of prompts that don't match it.

    A prompt is ``without_topic`` if its payload is malformed or has no topic, and ``off_topic`` if
    its topic differs, suggesting a link to the wrong activity. Payloads are deduplicated per
    activity before parsing.
    """
    prompts = messages.where(rules.is_prompt).where(all_not_null("activity_id"))
    row_count = col("count")
    has_topic = all_not_null("topic")

    def row_count_if(condition: Column) -> Column:
        return flag(condition) * row_count

    return (
        with_payload_text(
            prompts.groupBy("activity_id", "payload").count(), "topic", *_TOPIC_KEYS
        )
        .groupBy("activity_id", "topic", all_not_null("payload").alias("has_payload"))
        .agg(F.sum(row_count).alias("count"))
        .groupBy("activity_id")
        .agg(
            min_by("topic", struct(~has_topic, -row_count, "topic")).alias("topic"),
            F.sum(row_count).alias("prompts"),
            F.sum(row_count_if(~col("has_payload"))).alias("without_payload"),
            F.sum(row_count_if(col("has_payload") & ~has_topic)).alias("without_topic"),
            (F.sum(row_count_if(has_topic)) - F.max(row_count_if(has_topic))).alias(
                "off_topic"
            ),
        )
    )


def reply_delays(messages: DataFrame) -> DataFrame:
    """Compute the reply rate and median reply delay of each activity's outbound messages.

    A message counts as answered if the next message for the same student and activity is inbound.
    """
    answered_count = col("value_count")
    outbound_count = answered_count + col("null_count")
    return exact_summary_stats(
        _match_replies(messages), ["activity_id"], "seconds", {"median": 0.5}
    ).select(
        "activity_id",
        outbound_count.alias("outbound_messages"),
        answered_count.alias("answered_messages"),
        (answered_count / outbound_count).alias("reply_rate"),
        col("median").alias("median_delay_seconds"),
    )


@auto_slicing
def _match_replies(messages: DataFrame, *, slicing: Slicing) -> DataFrame:
    """Return distinct outbound messages with the reply delay in ``seconds``, null if unanswered."""
    conversation = (
        messages.where(col("direction").isin("outbound", "inbound"))
        .select(
            *STUDENT_ACTIVITY_KEY,
            parse_timestamp("message_ts").alias("sent_ts"),
            (col("direction") == "inbound").alias("is_inbound"),
        )
        .where(all_not_null(*STUDENT_ACTIVITY_KEY, "sent_ts"))
    )
    with_reply_ts = with_neighbour(
        repartition_by_student(conversation, slicing).distinct(),
        keys=STUDENT_ACTIVITY_KEY,
        time="sent_ts",
        ties=["is_inbound"],
        value="if(is_inbound, sent_ts, NULL)",
        alias="reply_ts",
        slicing=slicing,
    )
    delay_seconds = seconds_between(col("sent_ts"), col("reply_ts"))
    return with_reply_ts.where(~col("is_inbound")).withColumn("seconds", delay_seconds)


@auto_slicing
def unanswered_help_requests(
    messages: DataFrame, within_hours: int = 24, *, slicing: Slicing
) -> DataFrame:
    """Return help requests not answered in ``within_hours``, with the time of any late reply.

    The reply is the next outbound text message to the student, regardless of activity.
    """

    def select_distinct_times(
        direction: str, message_type: str, ts_col: str, *keys: str
    ) -> DataFrame:
        is_match = (col("direction") == direction) & (
            col("message_type") == message_type
        )
        times = messages.where(is_match).select(
            *keys, parse_timestamp("message_ts").alias(ts_col)
        )
        return repartition_by_student(
            times.where(all_not_null("student_id", ts_col)), slicing
        ).distinct()

    replies = with_neighbour(
        select_distinct_times("outbound", "text", "answered_ts", "student_id"),
        time="answered_ts",
        value="answered_ts",
        alias="previous_ts",
        backwards=True,
        slicing=slicing,
    )
    requests = join_intervals(
        select_distinct_times("inbound", "help", "asked_ts", *STUDENT_ACTIVITY_KEY),
        replies.withColumn("previous_ts", coalesce("previous_ts", min_time_bound())),
        time="asked_ts",
        start="previous_ts",
        end="answered_ts",
        how="left",
        slicing=slicing,
    ).drop("previous_ts")
    reply_ts = col("answered_ts")
    return requests.where(
        reply_ts.isNull() | (reply_ts > col("asked_ts") + hours(within_hours))
    )
