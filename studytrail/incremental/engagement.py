"""Incremental maintenance of the engagement and funnel marts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from studytrail.functions.columns import all_not_null, union_by_name
from studytrail.functions.times import parse_timestamp
from studytrail.incremental import marks
from studytrail.incremental.loads import NO_INDEX, LoadIndex
from studytrail.models import marts, signals
from studytrail.models.attribution import open_windows
from studytrail.operators.neighbours import with_aggregates
from studytrail.operators.skew import infer_slicing, repartition_by_student
from studytrail.privacy.erased import register_erasure_filter
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import scoped_materializer
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs
from studytrail.storage.table import Result, VersionedTable
from studytrail.storage.warehouse import Warehouse

MERGED_ENGAGEMENT = "merged_engagement"

# Outcome columns aggregated by the funnel, and the columns that store their previous values.
_OUTCOMES = {
    "is_reached": "int",
    "video_max_progress": "double",
    "quiz_is_completed": "int",
    "project_is_completed": "int",
}
_OLD_OUTCOMES = tuple(f"old_{name}" for name in _OUTCOMES)

# State stored alongside the mart's columns so that new rows can be merged with existing ones.
_STATE_COLUMNS = (
    "first_prompt_ts",
    "window_end_ts",
    "last_message_ts",
    "was_reached",
    "has_replied",
    *(f"{step}_ts" for step in signals.STEPS),
    *_OLD_OUTCOMES,
)


class EngagementMart:
    """Engagement mart maintained by upserting batches of log rows.

    Signals are min/max aggregates, so new rows merge directly with stored ones, and only the
    affected students' buckets are read. Historical events are reprocessed only when a prompt shifts
    an attribution window, and only from that window onward. The result is independent of how rows
    are split into batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._spark = spark
        self._rules = rules
        self._pairs = VersionedTable(spark, f"{path}/pairs", key=STUDENT_ACTIVITY_KEY)
        self._steps = VersionedTable(spark, f"{path}/steps", bucket_by="student_id")
        self.tables = self._pairs, self._steps
        self.result = Result(self._pairs, _STATE_COLUMNS)

    def has(self, label: str) -> bool:
        """Return whether the batch identified by ``label`` has been merged."""
        return self._pairs.has(label)

    def read(self) -> DataFrame:
        """Read the mart as of the latest merged batch."""
        return self.result.read()

    def changes(self, label: str) -> DataFrame:
        """Return a batch's change feed: new outcomes with ``weight`` 1, replaced ones with -1."""
        weights = when(_is_existing_row(), lit([1, -1])).otherwise(lit([1]))
        changes_df = self._pairs.written_by(label).withColumn(
            "weight", explode(weights)
        )
        outcomes = (
            f"if(weight = 1, {name}, old_{name}) AS {name}" for name in _OUTCOMES
        )
        return changes_df.selectExpr(*STUDENT_ACTIVITY_KEY, *outcomes, "weight")

    def merge_until(
        self, logs: Logs, cutoff: datetime, index: LoadIndex = NO_INDEX
    ) -> None:
        """Merge rows from the full ``logs`` between the last high-water mark and ``cutoff``.

        If an ``index`` of all three logs is provided, only files that overlap the batch are read.
        """
        batch = marks.get_next_batch(
            logs.stacked(), self._pairs.last_label(), cutoff, index.sizes
        )
        if batch:
            logs = Logs(*(index.narrow(log_df, batch) for log_df in logs))
            # Merging is idempotent, so late arrivals needn't be separated from already merged rows.
            self.merge(logs.where(batch.is_new | batch.may_be_new), batch.mark)

    def merge(self, batch: Logs, label: str) -> None:
        """Merge a batch idempotently, so retries and accidental replays are safe."""
        if self.has(label):
            return
        steps = signals.learning_steps(batch)
        with scoped_materializer(self._spark) as materialize:
            if self._pairs.exists():
                pairs = materialize(
                    self._with_current_windows(materialize(self._named_pairs(batch)))
                )
                shifted_pairs = pairs.where("has_moved")
                replayed_steps = materialize(
                    self._steps.read_since(shifted_pairs, "window_start_ts", "event_ts")
                )
                self._steps.append(steps, label)
                steps = union_by_name(
                    [_mark_touched(self._steps.written_by(label)), replayed_steps]
                )
                merged = self._with_current_events(pairs, steps).where("is_touched")
            else:
                self._steps.append(steps, label)
                merged = self._first_pairs(batch)
            updates_df = marts.engagement_from_signals(
                merged, self._rules, *_STATE_COLUMNS
            )
            self._pairs.upsert(updates_df, label, _is_existing_row())

    def _first_pairs(self, batch: Logs) -> DataFrame:
        """Compute the student-activity pairs for the initial load, as in a full refresh."""
        pairs = signals.pair_signals(batch, self._rules)
        null_cols = (lit(None).cast(dtype) for dtype in _OUTCOMES.values())
        return pairs.withColumns(dict(zip(_OLD_OUTCOMES, null_cols)))

    def _named_pairs(self, batch: Logs) -> DataFrame:
        """Aggregate a batch's message signals and earliest event time per student-activity pair."""
        event_ts = parse_timestamp("event_ts").alias("new_event_ts")
        events = (
            log_df.select(*STUDENT_ACTIVITY_KEY, event_ts)
            for log_df in (batch.video, batch.assessments)
        )
        agg_funcs = {**signals.MESSAGE_SIGNALS, "new_event_ts": F.min}
        df = union_by_name(
            [signals.message_row_signals(batch.messages, self._rules), *events]
        )
        return df.groupBy(STUDENT_ACTIVITY_KEY).agg(
            *(func(name).alias(name) for name, func in agg_funcs.items())
        )

    def _with_current_windows(self, batch_pairs: DataFrame) -> DataFrame:
        """Return the pairs a batch may affect, with updated message signals and windows.

        These are ``batch_pairs`` plus any pair whose window has shifted or may contain a new event.
        """
        old_cols = {
            f"old_{name}": name
            for name in ("first_prompt_ts", "window_end_ts", *_OUTCOMES)
        }
        existing_df = self._pairs.read_keys_of(batch_pairs, ["student_id"])
        slicing = infer_slicing(batch_pairs, existing_df)
        existing_df = existing_df.withColumns(
            {old_name: col(name) for old_name, name in old_cols.items()}
        )
        combined_df = repartition_by_student(
            union_by_name([_mark_touched(batch_pairs), existing_df]), slicing
        )
        pairs = signals.aggregate_signals(
            combined_df, also=["is_touched", "new_event_ts", *old_cols]
        )
        windows = open_windows(pairs, self._rules, slicing=slicing)
        student_aggs = {"since": F.min("new_event_ts")}
        is_unchanged = "window_start_ts <=> old_first_prompt_ts AND window_end_ts <=> old_window_end_ts"
        return (
            with_aggregates(windows, ["student_id"], student_aggs, slicing=slicing)
            .withColumn("has_moved", ~expr(is_unchanged))
            .where("is_touched OR has_moved OR window_end_ts > since")
        )

    def _with_current_events(self, pairs: DataFrame, steps: DataFrame) -> DataFrame:
        """Merge ``steps`` into the event signals, recomputing them for pairs whose window shifted."""
        has_moved = col("has_moved")
        valid_signals = {
            name: when(~has_moved, col(name)) for name in signals.EVENT_SIGNALS
        }
        windows = pairs.select(
            *STUDENT_ACTIVITY_KEY, "window_start_ts", "window_end_ts"
        )
        return signals.aggregate_signals(
            pairs.withColumns(
                {**valid_signals, "is_touched": col("is_touched") | has_moved}
            ),
            signals.event_signals(steps, windows),
            also=["window_end_ts", "is_touched", *_OLD_OUTCOMES],
        )


def open_merged_mart(
    warehouse: Warehouse, rules: Rules = DEFAULT_RULES
) -> EngagementMart:
    """Open the warehouse's incremental engagement mart, queryable as ``gold.merged_engagement``."""
    mart = EngagementMart(
        warehouse.spark, warehouse.path("gold", MERGED_ENGAGEMENT), rules
    )
    register_erasure_filter(warehouse, *mart.tables)
    warehouse.keep_published("gold", MERGED_ENGAGEMENT, mart.result)
    return mart


def _mark_touched(df: DataFrame) -> DataFrame:
    return df.withColumn("is_touched", lit(True))


def _is_existing_row() -> Column:
    """Return true where a merged row updates an existing row; stored flags are never null."""
    return all_not_null("old_is_reached")


class FunnelMart:
    """Activity funnel updated incrementally from the engagement mart's change feed."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self._rules = rules
        self._table = VersionedTable(spark, path)
        self.result = Result(self._table)

    def read(self) -> DataFrame:
        """Read the funnel as of the latest merged batch."""
        return self._table.read()

    def merge(self, changes: DataFrame, label: str) -> None:
        """Apply a batch's ``EngagementMart.changes`` unless they have already been applied."""
        counts = marts.funnel_counts(changes, self._rules, weight=col("weight"))
        if self._table.exists():
            sums = (
                F.sum(name).alias(name)
                for name in counts.columns
                if name != "activity_id"
            )
            counts = (
                union_by_name([counts, self.read()]).groupBy("activity_id").agg(*sums)
            )
        self._table.replace(marts.with_conversion_rates(counts), label)
