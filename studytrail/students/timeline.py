"""Student timelines across all activities: actions, sessions, active counts, retention and streaks.

Each report pre-aggregates actions to one row per student and time bucket, day or week. A student's
window partition therefore has at most one row per period, even for high-volume accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    make_dt_interval,
    min_by,
    posexplode,
    sequence,
    struct,
)

from studytrail.functions.columns import flag, all_not_null, union_by_name
from studytrail.functions.times import days, time_bucket, week_start
from studytrail.operators.ranking import with_running_total
from studytrail.session import materialize_and_measure
from studytrail.sources.tables import Logs

SOURCES = ("message", "video", "assessment")

_MAX_LOAD_DELAY_DAYS = 365
_TRAILING_DAYS = (1, 7, 28)


def extract_action_rows(logs: Logs) -> DataFrame:
    """Extract student-initiated actions from the logs, including duplicates.

    Rows timestamped after their load time, or over a year before it, are dropped as clock errors.
    """
    action_logs = Logs(
        logs.messages.where(col("direction") == "inbound"),
        logs.video,
        logs.assessments.where(col("event_type").isin("started", "completed")),
    )
    actions = union_by_name(
        log.select(
            "student_id",
            col("happened_at").alias("action_ts"),
            lit(source).alias("source"),
            "loaded_at",
        )
        for source, log in zip(SOURCES, action_logs.with_times())
    )
    loaded_at = col("loaded_at")
    has_valid_timestamp = col("action_ts").between(
        loaded_at - days(_MAX_LOAD_DELAY_DAYS), loaded_at
    )
    return actions.where(all_not_null("student_id") & has_valid_timestamp)


def student_actions(logs: Logs) -> DataFrame:
    """Return student actions, deduplicated by student, timestamp and source."""
    return (
        extract_action_rows(logs)
        .groupBy("student_id", "action_ts", "source")
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )


def sessionize_actions(actions: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Split each student's distinct actions into sessions on gaps longer than ``gap_minutes``.

    A time bucket of that width cannot contain such a gap, so sessions are built from whole buckets.
    """
    count_columns = [f"{source}_actions" for source in SOURCES]
    buckets = actions.groupBy("student_id", time_bucket("action_ts", gap_minutes)).agg(
        F.min("action_ts").alias("start_ts"),
        F.max("action_ts").alias("end_ts"),
        *(
            count_if(col("source") == source).alias(f"{source}_actions")
            for source in SOURCES
        ),
    )
    student_window = Window.partitionBy("student_id").orderBy("start_ts")
    gap = col("start_ts") - lag("end_ts").over(student_window)
    continues_session = flag(gap <= make_dt_interval(mins=lit(gap_minutes)))
    cumulative_window = student_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        buckets.withColumn("begins", 1 - continues_session)
        .withColumn("session_number", F.sum("begins").over(cumulative_window))
        .groupBy("student_id", "session_number")
        .agg(
            F.min("start_ts").alias("start_ts"),
            F.max("end_ts").alias("end_ts"),
            *(F.sum(column).alias(column) for column in count_columns),
        )
    )


def compute_peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent students for each day that overlaps a session.

    Session bounds are inclusive. A running total of starts minus ends avoids a self-join on
    sessions. ``peak_ts`` is when the peak was first reached, which is midnight if it carries over
    from the previous day.
    """

    def build_change_sql(timestamp_sql: str, starts: int, ends: int) -> str:
        return f"named_struct('moment', {timestamp_sql}, 'starts', {starts}, 'ends', {ends})"

    later_days_sql = (
        "array_remove(sequence(date(start_ts), date(end_ts)), date(start_ts))"
    )
    midnights_sql = f"transform({later_days_sql}, day -> {build_change_sql('day::TIMESTAMP_NTZ', 0, 0)})"
    changes_sql = f"inline(array({build_change_sql('start_ts', 1, 0)}, {build_change_sql('end_ts', 0, 1)}) || {midnights_sql})"
    changes = (
        sessions.selectExpr(changes_sql)
        .groupBy("moment")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
    )
    concurrency = col("running_total") + col("ends")
    return (
        with_running_total(changes, [], ["moment"], col("starts") - col("ends"))
        .groupBy(col("moment").cast("date").alias("action_date"))
        .agg(
            F.sum("starts").alias("sessions_begun"),
            F.max(concurrency).alias("peak_students"),
            min_by("moment", struct(-concurrency, "moment")).alias("peak_ts"),
        )
    )


def count_active_students(actions: DataFrame) -> DataFrame:
    """Compute exact daily and trailing 7- and 28-day counts of active students.

    Each active day contributes only until the student's next active day. This prevents double
    counting, so the trailing distinct counts reduce to sums.
    """
    student_window = Window.partitionBy("student_id").orderBy("day")
    days_until_next = datediff(lead("day").over(student_window), "day")
    intervals = (
        actions.select("student_id", col("action_ts").cast("date").alias("day"))
        .distinct()
        .select(
            "day",
            least(days_until_next, lit(max(_TRAILING_DAYS))).alias("length"),
            lag("day").over(student_window).isNull().alias("is_new"),
        )
        .groupBy("day", "length", "is_new")
        .count()
    )
    days_since_active = col("age")
    student_count = col("count")
    return (
        intervals.withColumn("age", explode(sequence(lit(0), col("length") - 1)))
        .groupBy(date_add("day", days_since_active).alias("action_date"))
        .agg(
            *(
                F.sum(flag(days_since_active < n) * student_count).alias(f"active_{n}d")
                for n in _TRAILING_DAYS
            ),
            F.sum(flag((days_since_active == 0) & col("is_new")) * student_count).alias(
                "new_students"
            ),
        )
        .where(col("active_1d") > 0)
    )


def _active_weeks(actions: DataFrame) -> DataFrame:
    return actions.select(
        "student_id", week_start("action_ts").alias("week")
    ).distinct()


def _with_last_week(df: DataFrame) -> tuple[DataFrame, Column]:
    materialized, metrics = materialize_and_measure(df, week=F.max("week"))
    return materialized, lit(metrics["week"]).cast("date")


def compute_cohort_retention(actions: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each student's first active week."""
    cohort_week = F.min("week").over(Window.partitionBy("student_id"))
    student_weeks = _active_weeks(actions).withColumn("cohort_week", cohort_week)
    active_counts, last_week = _with_last_week(
        student_weeks.groupBy("cohort_week", "week").count()
    )
    weeks = sequence("cohort_week", last_week, days(7))
    student_count = coalesce("count", lit(0))
    return (
        active_counts.where(col("week") == col("cohort_week"))
        .select(
            "cohort_week",
            col("count").alias("cohort_size"),
            posexplode(weeks).alias("week_offset", "week"),
        )
        .join(active_counts, ["cohort_week", "week"], "left")
        .select(
            "cohort_week",
            "week_offset",
            "cohort_size",
            student_count.alias("active_students"),
            (student_count / col("cohort_size")).alias("retention"),
        )
    )


def compute_streaks(actions: DataFrame) -> DataFrame:
    """Compute each student's current and longest streak of active weeks; the earliest wins ties."""
    weeks, last_week = _with_last_week(_active_weeks(actions))
    row_number = F.row_number().over(Window.partitionBy("student_id").orderBy("week"))
    streak_length = col("length")
    return (
        weeks.withColumn("streak", date_sub("week", 7 * row_number))
        .groupBy("student_id", "streak")
        .agg(
            count("*").alias("length"),
            F.min("week").alias("start"),
            (F.max("week") == last_week).alias("is_current"),
        )
        .groupBy("student_id")
        .agg(
            F.sum(streak_length).alias("active_weeks"),
            F.max(streak_length).alias("longest_streak"),
            min_by("start", struct(-streak_length, "start")).alias(
                "longest_streak_start"
            ),
            F.max(flag(col("is_current")) * streak_length).alias("current_streak"),
        )
    )
