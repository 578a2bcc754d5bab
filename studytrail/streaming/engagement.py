"""Streaming activity funnel and alerts for students who don't respond to a prompt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, when

from studytrail.functions.columns import first_match, all_not_null, union_by_name
from studytrail.functions.times import hours, time_literal, time_bucket
from studytrail.incremental.engagement import EngagementMart, FunnelMart
from studytrail.models.attribution import first_prompts
from studytrail.operators.joins import null_safe_join
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import scoped_materializer
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs
from studytrail.storage.table import Result, VersionedTable
from studytrail.streaming.live_table import LiveMerge
from studytrail.students.timeline import extract_action_rows


class LiveFunnel(LiveMerge):
    """The activity funnel and its underlying ``engagement`` mart, over all rows read so far."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, path)
        self.engagement = EngagementMart(spark, f"{path}/engagement", rules)
        self._funnel = FunnelMart(spark, f"{path}/funnel", rules)
        self.result = self._funnel.result

    def results(self, name: str) -> dict[str, Result]:
        return {name: self.result, f"{name}_engagement": self.engagement.result}

    def merge(self, batch: Logs, label: str) -> None:
        self.engagement.merge(batch, label)
        self._funnel.merge(self.engagement.changes(label), label)


class LiveNudges(LiveMerge):
    """Alerts for students who are inactive for ``wait_hours`` after a first prompt.

    Each prompted student-activity pair has status ``waiting``, ``answered`` or ``alert``. The
    current time is the latest ``loaded_at`` seen, not wall-clock time. A late-arriving action
    retracts an alert, and a late-arriving earlier prompt causes its pair to be re-evaluated.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        wait_hours: int = 48,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, path)
        self._wait_hours = wait_hours
        self._rules = rules
        self._clock = VersionedTable(spark, f"{path}/clock")
        self._actions = VersionedTable(spark, f"{path}/actions", bucket_by="student_id")
        self._prompts = VersionedTable(
            spark, f"{path}/prompts", key=STUDENT_ACTIVITY_KEY
        )
        self.result = Result(self._prompts, ["status"], "status = 'alert'")

    def merge(self, batch: Logs, label: str) -> None:
        now = self._advance_clock(batch, label)
        prompts_df = (
            first_prompts(batch.messages, self._rules)
            .where(all_not_null(*STUDENT_ACTIVITY_KEY, "first_prompt_ts"))
            .selectExpr(
                *STUDENT_ACTIVITY_KEY,
                "first_prompt_ts AS prompted_ts",
                "string(NULL) AS status",
            )
        )
        with scoped_materializer(self.spark) as materialize:
            pairs_df = prompts_df = materialize(prompts_df)
            history = []
            if self._actions.exists():
                history.append(
                    self._actions.read_since(prompts_df, "prompted_ts", "last_ts")
                )
            self._actions.append(self._action_spans(batch), label)
            actions_df = self._actions.written_by(label)
            if self._prompts.exists():
                pairs_df = self._open_pairs(prompts_df, actions_df, now)
            updates_df = self._with_new_status(
                pairs_df, union_by_name([actions_df, *history]), now
            )
            self._prompts.upsert(updates_df, label)

    def _advance_clock(self, batch: Logs, label: str) -> Column:
        previous_clock = [self._clock.read()] if self._clock.exists() else []
        load_times_df = union_by_name([batch.stacked(), *previous_clock])
        self._clock.replace(
            load_times_df.agg(F.max("loaded_at").alias("loaded_at")), label
        )
        return time_literal(self._clock.read().first().loaded_at)

    def _slice(self, time_col: str) -> Column:
        return time_bucket(time_col, 60 * self._wait_hours)

    def _action_spans(self, batch: Logs) -> DataFrame:
        """Return each student's first and last action time per ``wait_hours`` time bucket.

        A response window covers the end of one bucket and the start of the next, so if it contains
        any action, it also contains one of these timestamps.
        """
        return (
            extract_action_rows(batch)
            .groupBy("student_id", self._slice("action_ts").alias("slice"))
            .agg(
                F.min("action_ts").alias("first_ts"),
                F.max("action_ts").alias("last_ts"),
            )
        )

    def _open_pairs(
        self, prompts_df: DataFrame, new_actions_df: DataFrame, now: Column
    ) -> DataFrame:
        """Return the student-activity pairs whose status may change.

        These are pairs that are newly prompted, are due by ``now``, or may have a new action in
        their response window. Status is null for new pairs and those whose prompt moved earlier.
        """
        status = col("status")
        min_prompt_ts = F.min("prompted_ts")
        is_open = ~status.eqNullSafe("answered")
        candidates = [
            self._prompts.read_keys_of(prompts_df, STUDENT_ACTIVITY_KEY),
            self._prompts.read().where((status == "waiting") & (col("due_ts") <= now)),
            self._prompts.read_since(new_actions_df, "first_ts", "due_ts").where(
                is_open
            ),
        ]
        is_same_prompt = (
            F.min(when(all_not_null("status"), col("prompted_ts"))) == min_prompt_ts
        )
        # Boolean flags allow hash aggregation; aggregating the status string would force a sort.
        old_status = first_match(
            {s: bool_or(status == s) for s in ("answered", "alert", "waiting")}
        )
        return (
            union_by_name([prompts_df, *candidates])
            .groupBy(STUDENT_ACTIVITY_KEY)
            .agg(
                min_prompt_ts.alias("prompted_ts"),
                when(is_same_prompt, old_status).alias("status"),
            )
            .where(is_open)
        )

    def _with_new_status(
        self, pairs_df: DataFrame, actions_df: DataFrame, now: Column
    ) -> DataFrame:
        """Recompute each pair's status and return only the pairs that changed."""
        prompted_ts = col("prompted_ts")
        due_ts = col("due_ts")

        def is_in_window(time_col: str) -> Column:
            return (col(time_col) >= prompted_ts) & (col(time_col) < due_ts)

        windows_df = pairs_df.withColumn(
            "due_ts", prompted_ts + hours(self._wait_hours)
        ).withColumn(
            "slice", explode(array(self._slice("prompted_ts"), self._slice("due_ts")))
        )
        has_acted = bool_or(is_in_window("first_ts") | is_in_window("last_ts"))
        status = first_match(
            {"answered": has_acted, "alert": due_ts <= now}, otherwise="waiting"
        )
        return (
            null_safe_join(windows_df, actions_df, ["slice", "student_id"], "left")
            .groupBy(
                *STUDENT_ACTIVITY_KEY,
                prompted_ts,
                due_ts,
                col("status").alias("old_status"),
            )
            .agg(status.alias("status"))
            .where(~col("status").eqNullSafe(col("old_status")))
            .drop("old_status")
        )
