"""Weekly SCD Type 2 history of the engagement mart, computed in a single pass over the logs.

Each (student, cutoff) combination is treated as a separate student, so the standard models apply.
To limit cost, events are not replicated to every cutoff. Each student's timeline is first split
into intervals at every historical attribution window boundary. Only one aggregate per interval and
week is replicated, and only to the cutoffs at which its window can still change.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    date_add,
    date_from_unix_date,
    explode,
    expr,
    get,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    split,
    struct,
    unix_date,
    when,
)

from studytrail.functions.columns import all_not_null, union_by_name
from studytrail.functions.times import days, week_start
from studytrail.models import marts, signals
from studytrail.models.attribution import attribute_events, open_windows
from studytrail.operators.neighbours import with_aggregates, with_neighbour
from studytrail.operators.skew import Slicing, infer_slicing, repartition_by_student
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import materialize
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs


def build_engagement_history(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the mart's rows as of the start of each Monday, using only data loaded before then.

    A student-activity pair gets a new ``version`` whenever its row changes; ``valid_to`` is null
    for the current version.
    """
    cutoff = date_add(week_start("loaded_at"), 7)
    weekly_logs = Logs(*(_encode_snapshot_key(log_df, cutoff) for log_df in logs))
    weekly_signals = materialize(
        _decode_snapshot_key(
            signals.aggregate_signals(signals.log_row_signals(weekly_logs, rules))
        )
    )
    steps = _decode_snapshot_key(signals.learning_steps(weekly_logs))
    window_starts = materialize(_get_window_starts(weekly_signals))
    intervals = materialize(
        _aggregate_by_interval(steps, window_starts, rules, infer_slicing(*logs))
    )
    slicing = infer_slicing(window_starts, intervals)
    expanded_df = _expand_to_open_cutoffs(
        union_by_name([window_starts, intervals]), slicing
    )
    is_start = col("is_start")
    prompts = expanded_df.where(is_start).select(
        *STUDENT_ACTIVITY_KEY, "cut", expr("event_ts AS first_prompt_ts")
    )
    events = expanded_df.where(~is_start).select(
        "student_id", "cut", "event_ts", *signals.EVENT_SIGNALS
    )
    windows = open_windows(prompts, rules, within=["cut"], slicing=slicing)
    attributed_df = attribute_events(
        events, windows, "right", within=["cut"], slicing=slicing
    )
    event_signals = attributed_df.groupBy(*STUDENT_ACTIVITY_KEY, "cut").agg(
        *_build_agg_columns(signals.EVENT_SIGNALS)
    )
    return _build_versions(
        marts.engagement_from_signals(
            _accumulate_signals(weekly_signals, event_signals), rules, "cut"
        )
    )


def _encode_snapshot_key(rows: DataFrame, cut: Column) -> DataFrame:
    """Replace ``student_id`` with a composite key of the cutoff and the student ID."""
    return rows.withColumn("student_id", concat_ws("/", unix_date(cut), "student_id"))


def _decode_snapshot_key(rows: DataFrame) -> DataFrame:
    """Split the key built by ``_encode_snapshot_key`` back into ``student_id`` and ``cut``."""
    parts = split("student_id", "/", 2)
    cutoff = date_from_unix_date(parts[0].cast("int"))
    return rows.withColumns({"student_id": get(parts, 1), "cut": cutoff})


def _build_agg_columns(
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> list[Column]:
    return [func(name).alias(name) for name, func in agg_funcs.items()]


def _get_window_starts(weekly_signals: DataFrame) -> DataFrame:
    """Return each historical window start as ``event_ts``, valid from ``cut`` to ``until``."""
    cutoff_window = Window.partitionBy(STUDENT_ACTIVITY_KEY).orderBy("cut")
    prompt_ts = col("first_prompt_ts")
    prev_min_ts = F.min(prompt_ts).over(
        cutoff_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        weekly_signals.where(all_not_null("student_id", "first_prompt_ts"))
        .withColumn("is_earliest", coalesce(prompt_ts < prev_min_ts, lit(True)))
        .where("is_earliest")
        .select(
            *STUDENT_ACTIVITY_KEY,
            "cut",
            prompt_ts.alias("event_ts"),
            lit(True).alias("is_start"),
        )
        .withColumn("until", lead("cut").over(cutoff_window))
    )


def _aggregate_by_interval(
    steps: DataFrame, window_starts: DataFrame, rules: Rules, slicing: Slicing
) -> DataFrame:
    """Aggregate steps by student, week and interval, using the interval start as ``event_ts``."""
    prompt_ts = col("event_ts")
    starts_slicing = infer_slicing(window_starts)
    bound = explode(array(prompt_ts, prompt_ts + days(rules.horizon_days)))
    bounds = repartition_by_student(window_starts, starts_slicing).select(
        "student_id", bound.alias("window_start_ts")
    )
    neighbour_kwargs = {"time": "window_start_ts", "value": "window_start_ts"}
    intervals = with_neighbour(
        bounds.distinct(),
        **neighbour_kwargs,
        alias="window_end_ts",
        slicing=starts_slicing,
    )
    return (
        signals.event_signals(steps, intervals, slicing=slicing)
        .groupBy("student_id", "cut", col("window_start_ts").alias("event_ts"))
        .agg(*_build_agg_columns(signals.EVENT_SIGNALS), lit(False).alias("is_start"))
    )


def _expand_to_open_cutoffs(rows: DataFrame, slicing: Slicing) -> DataFrame:
    """Replicate window starts and intervals to the student's cutoffs where their window may change.

    A window start that never shifts isolates earlier rows from later ones. The segment up to that
    start is therefore final once its last row has been loaded. If a student has too many windows to
    determine this in a single task, rows are replicated to all later cutoffs instead.
    """
    student_aggs = {"cuts": collect_set("cut")}
    rows = with_aggregates(
        repartition_by_student(rows, slicing),
        ["student_id"],
        student_aggs,
        slicing=slicing,
    )
    is_open = "later >= cut AND (until IS NULL OR later < until)"
    if not slicing.is_needed:
        event_window = Window.partitionBy("student_id").orderBy("event_ts")
        segment_id = count_if(col("is_start") & ~all_not_null("until")).over(
            event_window
        )
        rows = (
            rows.withColumns(
                {"part": segment_id, "loaded": F.max("cut").over(event_window)}
            )
            .withColumn("loaded", greatest("loaded", lead("loaded").over(event_window)))
            .withColumn(
                "settled",
                F.max("loaded").over(Window.partitionBy("student_id", "part")),
            )
        )
        is_open += " AND later <= settled"
    expanded_df = rows.withColumn("later", explode("cuts")).where(is_open)
    return expanded_df.withColumn("cut", col("later"))


def _accumulate_signals(
    weekly_signals: DataFrame, event_signals: DataFrame
) -> DataFrame:
    """Return each pair's cumulative signals at every cutoff with new rows or recomputed events."""
    running_window = (
        Window.partitionBy(STUDENT_ACTIVITY_KEY)
        .orderBy("cut")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    message_cols = (
        func(name).over(running_window).alias(name)
        for name, func in signals.MESSAGE_SIGNALS.items()
    )
    latest_events = last(
        when(col("is_counted"), struct(*signals.EVENT_SIGNALS)), ignorenulls=True
    )
    return (
        union_by_name(
            [weekly_signals, event_signals.withColumn("is_counted", lit(True))]
        )
        .repartition(*STUDENT_ACTIVITY_KEY)
        .groupBy(*STUDENT_ACTIVITY_KEY, "cut")
        .agg(
            *_build_agg_columns(
                {
                    **signals.MESSAGE_SIGNALS,
                    **signals.EVENT_SIGNALS,
                    "is_counted": F.max,
                }
            )
        )
        .select(
            *STUDENT_ACTIVITY_KEY,
            "cut",
            *message_cols,
            latest_events.over(running_window).alias("events"),
        )
        .select("*", "events.*")
    )


def _build_versions(snapshots: DataFrame) -> DataFrame:
    tracked_cols = snapshots.drop(*STUDENT_ACTIVITY_KEY, "cut").columns
    cutoff_window = Window.partitionBy(STUDENT_ACTIVITY_KEY).orderBy("cut")
    cutoff_ts = col("cut").cast("timestamp_ntz")
    is_unchanged = struct(tracked_cols).eqNullSafe(
        lag(struct(tracked_cols)).over(cutoff_window)
    )
    return (
        snapshots.withColumn("is_unchanged", is_unchanged)
        .where("NOT is_unchanged")
        .select(
            *STUDENT_ACTIVITY_KEY,
            row_number().over(cutoff_window).alias("version"),
            *tracked_cols,
            cutoff_ts.alias("valid_from"),
            lead(cutoff_ts).over(cutoff_window).alias("valid_to"),
        )
    )
