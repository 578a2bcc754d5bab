"""Live tables for video viewing, where late data can update previously written rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, struct

from studytrail.functions.columns import all_not_null, union_by_name
from studytrail.functions.times import parse_timestamp, time_bucket
from studytrail.models import viewing
from studytrail.models.attribution import (
    attribute_events,
    deduplicate_video_events,
    first_prompts,
    open_windows,
    timestamped_events,
)
from studytrail.operators.skew import (
    Slicing,
    infer_slicing,
    collapse_duplicates,
    repartition_by_student,
)
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import scoped_materializer
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY, VIDEO
from studytrail.sources.tables import Logs
from studytrail.storage.table import Result, VersionedTable
from studytrail.streaming.live_table import LiveMerge, LiveTable

_EVENT_KEY = ["student_id", "event_ts", "event_type", "position"]
_EVENT_COLUMNS = ["student_id", "event_ts", "event_type", "progress_percent"]
_ATTRIBUTION_TYPE = "struct<activity_id: string, window_start_ts: timestamp_ntz>"


class LiveVideoAttribution(LiveMerge):
    """Deduplicated player events, attributed to activity windows as prompts arrive.

    Unmatched events are also stored, since a late prompt can open a window that covers them.
    """

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path)
        self._rules = rules
        self._windows = VersionedTable(
            spark, f"{path}/windows", key=STUDENT_ACTIVITY_KEY
        )
        self._events = VersionedTable(spark, f"{path}/events", key=_EVENT_KEY)
        hidden_columns = ["position", "window_start_ts"]
        self.result = Result(
            self._events, hidden_columns, "window_start_ts IS NOT NULL"
        )

    def prepare(self, source: Logs) -> DataFrame:
        is_video_or_prompt = (col("table_name") == VIDEO) | expr(self._rules.is_prompt)
        return super().prepare(source).where(is_video_or_prompt).drop("loaded_at")

    def merge(self, batch: Logs, label: str) -> None:
        events = timestamped_events(batch.video).select(_EVENT_COLUMNS)
        with scoped_materializer(self.spark) as materialize:
            prompts = materialize(first_prompts(batch.messages, self._rules))
            self._windows.upsert(self._moved_windows(prompts), label)
            candidates, slicing_inputs = events.withColumn(
                "old", lit(None).cast(_ATTRIBUTION_TYPE)
            ), [batch.video]
            if self._events.exists():
                changes = materialize(self._changes(batch.video, label))
                windows = self._windows.read_keys_of(
                    changes, ["student_id"], is_grouped=True
                )
                stored_events = materialize(self._events_in_doubt(changes))
                old_attribution = struct("activity_id", "window_start_ts").alias("old")
                candidates = candidates.unionByName(
                    stored_events.select(*_EVENT_COLUMNS, old_attribution)
                )
                slicing_inputs.append(stored_events)
            else:
                windows = self._windows.read()
            changed_events = _get_changed_attributions(
                candidates, windows, infer_slicing(*slicing_inputs, windows)
            )
            self._events.upsert(changed_events, label)

    def _changes(self, video: DataFrame, label: str) -> DataFrame:
        """Return affected students, with ``since`` marking where to start reprocessing, or null.

        Stored events are reprocessed when a window changes or a new event has null progress. Such
        an event must not overwrite a stored duplicate whose progress is -1.
        """
        changed_windows = self._windows.written_by(label).withColumnRenamed(
            "window_start_ts", "since"
        )
        null_progress_ts = parse_timestamp(
            "if(progress_percent IS NULL, event_ts, NULL)"
        )
        viewers = video.where(all_not_null("student_id")).select(
            "student_id", null_progress_ts.alias("since")
        )
        return (
            union_by_name([changed_windows, viewers])
            .groupBy("student_id")
            .agg(F.min("since").alias("since"))
        )

    def _events_in_doubt(self, changes: DataFrame) -> DataFrame:
        reprocess_bounds = changes.where(all_not_null("since"))
        return self._events.read_since(
            reprocess_bounds, "since", "event_ts", is_grouped=True
        )

    def _moved_windows(self, prompts: DataFrame) -> DataFrame:
        """Return the windows that the new first prompts create or whose bounds they change."""
        prompts = prompts.where(all_not_null("student_id", "first_prompt_ts"))
        bounds = ["window_start_ts", "window_end_ts"]
        if not self._windows.exists():
            windows = open_windows(prompts, self._rules, slicing=infer_slicing(prompts))
            return windows.select(*STUDENT_ACTIVITY_KEY, *bounds)
        stored_windows = self._windows.read_keys_of(prompts, ["student_id"])
        slicing = infer_slicing(prompts, stored_windows)
        earliest_prompts = (
            repartition_by_student(union_by_name([prompts, stored_windows]), slicing)
            .groupBy(STUDENT_ACTIVITY_KEY)
            .agg(
                F.min(coalesce("first_prompt_ts", "window_start_ts")).alias(
                    "first_prompt_ts"
                ),
                struct(*(F.max(bound).alias(bound) for bound in bounds)).alias("old"),
            )
        )
        windows = open_windows(earliest_prompts, self._rules, slicing=slicing)
        return windows.where(struct(*bounds) != col("old")).select(
            *STUDENT_ACTIVITY_KEY, *bounds
        )


def _get_changed_attributions(
    events: DataFrame, windows: DataFrame, slicing: Slicing
) -> DataFrame:
    """Attribute and deduplicate events, skipping those with unchanged attribution and progress."""
    collapsed = collapse_duplicates(events, slicing)
    attributed = attribute_events(
        collapsed, windows, "left", with_lane=True, slicing=slicing
    )
    same_attribution = "old <=> struct(activity_id, window_start_ts)"
    stored_progress = f"max(if({same_attribution}, progress_percent, NULL))"
    is_unchanged = f"bool_or({same_attribution}) AND {stored_progress} <=> max(progress_percent) AS is_same"
    group_columns = ["_lane", "activity_id", "window_start_ts"]
    changed_events = deduplicate_video_events(
        attributed, by=group_columns, measures=[is_unchanged]
    ).where("NOT is_same")
    return changed_events.select(
        *STUDENT_ACTIVITY_KEY,
        "event_ts",
        "event_type",
        "progress_percent",
        "position",
        "window_start_ts",
    )


class LiveViewingProgress(LiveTable[Logs]):
    """Viewing progress per student and video, using the activity IDs reported by the player.

    A late event can split or merge sessions anywhere in a student-activity pair's history. Only
    its time slice is re-sorted; the pair's row is then rebuilt from the stored slice summaries.
    """

    def __init__(self, spark: SparkSession, path: str, slice_minutes: int = 60) -> None:
        super().__init__(spark, path)
        self._slice_minutes = slice_minutes
        self._events = VersionedTable(spark, f"{path}/events", bucket_by="student_id")
        self._slices = VersionedTable(
            spark, f"{path}/slices", ["slice", "pair"], bucket_by="pair[0]"
        )
        self._pairs = VersionedTable(spark, f"{path}/result", key=STUDENT_ACTIVITY_KEY)
        self.result = Result(self._pairs)

    def prepare(self, source: Logs) -> DataFrame:
        return (
            timestamped_events(source.video.drop("loaded_at"))
            .where(all_not_null("activity_id"))
            .withColumn("slice", time_bucket("event_ts", self._slice_minutes))
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        self._events.append(batch, label)
        events = self._events.written_by(label)
        with scoped_materializer(self.spark) as materialize:
            if self._slices.exists():
                # Few of the batch's slices have earlier events, so read history only for those.
                keyed_events = events.withColumn("pair", array(*STUDENT_ACTIVITY_KEY))
                existing_slices = self._slices.read_keys_of(
                    keyed_events, ["slice", "pair"]
                ).selectExpr("slice", "pair[0] AS student_id", "pair[1] AS activity_id")
                stored_events = self._events.read_keys_of(
                    materialize(existing_slices), ["slice", *STUDENT_ACTIVITY_KEY]
                )
                events = events.unionByName(materialize(stored_events))
            events = collapse_duplicates(events, infer_slicing(events))
            summaries = viewing.slice_summaries(
                events, self._slice_minutes, distinct=True
            )
            self._slices.upsert(summaries, label)
        slices = self._slices.read_keys_of(self._slices.written_by(label), ["pair"])
        self._pairs.upsert(viewing.viewing_state(slices), label)
