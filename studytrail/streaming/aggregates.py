"""Live tables backed by standard streaming aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr

from studytrail.functions.columns import all_not_null
from studytrail.functions.times import hour_start, hours
from studytrail.models.attribution import (
    deduplicate_assessment_events,
    timestamped_events,
)
from studytrail.models.pairs import message_signals
from studytrail.operators.joins import null_safe_join
from studytrail.quality.expectations import LATE_AFTER_HOURS
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs
from studytrail.streaming.live_table import LiveAggregate


class LiveMessageSignals(LiveAggregate):
    """Message counts, flags and timestamps per student-activity pair."""

    key = STUDENT_ACTIVITY_KEY

    def prepare(self, source: Logs) -> DataFrame:
        return message_signals(source.messages)


class LiveAssessmentEvents(LiveAggregate):
    """Assessment events, deduplicated regardless of how often or how late they are redelivered."""

    key = ("student_id", "event_ts", "assessment_type", "event_type")

    def prepare(self, source: Logs) -> DataFrame:
        measures = ["count(*) AS copies", "min(loaded_at) AS first_loaded_at"]
        return deduplicate_assessment_events(
            timestamped_events(source.assessments), measures=measures
        )


class LiveHourlyTraffic(LiveAggregate):
    """Counts of rows, distinct students and late rows per log and event-time hour.

    Streaming aggregations don't support distinct counts. Alongside each hour's totals, the state
    holds a small entry per student, who is counted in the micro-batch that creates that entry.
    """

    key = ("table_name", "hour_start")
    bucket_by = "date(hour_start)"

    def prepare(self, source: Logs) -> DataFrame:
        is_late = col("loaded_at") > col("happened_at") + hours(LATE_AFTER_HOURS)
        return (
            source.with_times()
            .stacked()
            .withColumn("hour_start", hour_start("happened_at"))
            .withColumn("batch_time", current_timestamp())
            .selectExpr(
                "*", "stack(2, true, NULL, false, student_id) AS (is_total, student)"
            )
            .groupBy(*self.key, "is_total", "student")
            .agg(
                count("*").alias("row_count"),
                count_if(is_late).alias("late_rows"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        updates_df = batch_df.groupBy(*self.key).agg(
            F.max("row_count").alias("row_count"),
            count_if(col("is_new") & all_not_null("student")).alias("student_count"),
            F.max("late_rows").alias("late_rows"),
        )
        if not self._table.exists():
            return updates_df
        existing_df = self.read().select(
            *self.key, col("student_count").alias("earlier")
        )
        total_students = expr("student_count + ifnull(earlier, 0)")
        joined_df = null_safe_join(updates_df, existing_df, self.key, "left")
        return joined_df.withColumn("student_count", total_students).drop("earlier")
