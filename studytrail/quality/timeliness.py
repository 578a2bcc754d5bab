"""Freshness, load delay and load volume checks for the logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    lead,
    lit,
    sequence,
    size,
    sort_array,
    weekday,
    when,
)

from studytrail.functions.columns import first_match
from studytrail.functions.times import hours, seconds_between, time_literal
from studytrail.quality.checks import run_check_on_tables
from studytrail.quality.expectations import (
    ERROR_AFTER_HOURS,
    LATE_AFTER_HOURS,
    WARN_AFTER_HOURS,
)
from studytrail.session import materialize_and_measure
from studytrail.sources.tables import Logs


def source_freshness(logs: Logs) -> DataFrame:
    """Measure how far each log's latest load lags behind the latest load of any log.

    Event times later than their load time are ignored, so clock skew can't mask a stalled source.
    An empty log gets the status ``error``.
    """

    def get_latest_timestamps(_name: str, rows: DataFrame) -> DataFrame:
        valid_event_ts = when(
            col("happened_at") <= col("loaded_at"), col("happened_at")
        )
        return rows.agg(
            F.max("loaded_at").alias("latest_loaded_at"),
            F.max(valid_event_ts).alias("latest_event_ts"),
        )

    age_hours = (
        seconds_between(col("latest_loaded_at"), time_literal(logs.latest_load()))
        / 3600
    )
    status = first_match(
        {"pass": age_hours <= WARN_AFTER_HOURS, "warn": age_hours <= ERROR_AFTER_HOURS},
        otherwise="error",
    )
    return run_check_on_tables(
        get_latest_timestamps, logs.with_times().by_name()
    ).withColumns({"age_hours": age_hours, "status": status})


def load_delays(logs: Logs) -> DataFrame:
    """Count rows per log and load date, bucketed by the delay from event time to load time."""
    delay = col("loaded_at") - col("happened_at")
    delay_buckets = {
        "no_time_rows": delay.isNull(),
        "future_rows": delay < hours(0),
        "within_hour_rows": delay.between(hours(0), hours(1)),
        "within_day_rows": (delay > hours(1)) & (delay <= hours(LATE_AFTER_HOURS)),
        "late_rows": delay > hours(LATE_AFTER_HOURS),
    }
    return (
        logs.with_times()
        .stacked()
        .groupBy("table_name", col("loaded_at").cast("date").alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(condition).alias(name)
                for name, condition in delay_buckets.items()
            ),
        )
    )


def load_volume(
    logs: Logs, threshold_factor: float = 2.0, lookback_weeks: int = 4
) -> DataFrame:
    """Compare each log's row count per load date with the median for that weekday in prior weeks.

    A day is ``low`` or ``high`` if it deviates by more than ``threshold_factor``. Days with no
    loaded rows are included so that outages are detected.
    """
    daily_counts, metrics = materialize_and_measure(
        logs.stacked()
        .groupBy("table_name", col("loaded_at").cast("date").alias("day"))
        .count(),
        day=F.max("day"),
    )
    next_load_date = lead("day").over(Window.partitionBy("table_name").orderBy("day"))
    weekday_window = Window.partitionBy("table_name", weekday("load_date")).orderBy(
        "load_date"
    )
    row_count = col("row_count")
    baseline = col("usual_rows")
    status = first_match(
        {
            "unknown": baseline.isNull(),
            "low": row_count < baseline / threshold_factor,
            "high": row_count > baseline * threshold_factor,
        },
        otherwise="normal",
    )
    return (
        daily_counts.withColumn(
            "until", coalesce(next_load_date - 1, lit(metrics["day"]))
        )
        .withColumn("load_date", explode(sequence("day", "until")))
        .selectExpr(
            "table_name", "load_date", "if(load_date = day, count, 0) AS row_count"
        )
        .withColumn(
            "before",
            collect_list(row_count).over(
                weekday_window.rowsBetween(-lookback_weeks, -1)
            ),
        )
        .withColumn("usual_rows", _median(sort_array("before")))
        .select("table_name", "load_date", row_count, baseline, status.alias("status"))
    )


def _median(sorted_values: Column) -> Column:
    lower, upper = ((size(sorted_values) - offset) / 2 for offset in (1, 0))
    return (
        get(sorted_values, lower.cast("int")) + get(sorted_values, upper.cast("int"))
    ) / 2
