"""Tests for the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from studytrail import Logs, read_logs
from studytrail.models import attribution, marts, signals, viewing
from studytrail.operators import skew
from studytrail.session import settings


def _explain_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _shuffle_keys(plan: str) -> list[str]:
    return re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+", "", plan))


def test_video_signals_shuffle_each_log_once_by_student(spark, small_tables, capsys):
    logs = read_logs(spark, small_tables)
    plan = _explain_plan(
        viewing.build_from_logs(viewing.video_signals, logs.messages, logs.video),
        capsys,
    )
    assert _shuffle_keys(plan) == ["student_id", "student_id"]
    assert "EqualTo(direction,outbound)" in plan


def test_mart_prunes_columns_and_avoids_python_udfs(spark, small_tables, capsys):
    plan = _explain_plan(
        marts.activity_engagement(read_logs(spark, small_tables)), capsys
    )
    assert _shuffle_keys(plan) == ["student_id", "student_id"]
    assert plan.count("regexp_extract(") == 3
    assert not re.search("payload|loaded_at|score|Python|Cartesian|Broadcast", plan)


@pytest.mark.parametrize(
    ("slicing", "mart_shuffles", "event_shuffles"),
    [(skew.UNSLICED, 2, 2), (skew.Slicing((7,)), 6, 5)],
)
def test_attribution_scans_each_log_once_without_joins(
    spark, small_tables, capsys, slicing, mart_shuffles, event_shuffles
):
    logs = read_logs(spark, small_tables)
    mart_plan = _explain_plan(marts.activity_engagement(logs, slicing=slicing), capsys)
    events_plan = _explain_plan(
        attribution.attributed_video(logs.messages, logs.video, slicing=slicing), capsys
    )
    assert [plan.count("Location: ") for plan in (mart_plan, events_plan)] == [3, 2]
    assert [len(_shuffle_keys(plan)) for plan in (mart_plan, events_plan)] == [
        mart_shuffles,
        event_shuffles,
    ]
    assert "Join" not in mart_plan + events_plan


def test_view_sql_does_not_expose_hot_student_ids(spark):
    slicing = skew.infer_slicing(_create_skewed_logs(spark, "id").video)
    assert slicing.is_needed
    assert "shared" not in attribution.video_events.sql(
        "video", "windows", slicing=slicing
    )


def _create_skewed_logs(spark, offset_sql: str) -> Logs:
    """Create 150,000 video events for one student in one window, offset by ``offset_sql`` seconds."""
    timestamp_sql = f"string(TIMESTAMP_NTZ '2026-08-03 00:00:00' + make_dt_interval(0, 0, 0, {offset_sql}))"
    id_columns = [
        "concat('shared', id div 1000000) AS student_id",
        "'a' AS activity_id",
    ]
    messages = spark.range(1).selectExpr(
        *id_columns,
        f"{timestamp_sql} AS message_ts",
        "'outbound' AS direction",
        "'video_link' AS message_type",
    )
    video = spark.range(150_000).selectExpr(
        *id_columns,
        f"{timestamp_sql} AS event_ts",
        "'video_progress' AS event_type",
        "50D AS progress_percent",
    )
    return Logs(messages, video, video.limit(0))


def _max_partition_rows(df) -> int:
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_hot_key_is_spread_across_partitions(spark):
    logs = _create_skewed_logs(spark, "id * 4")
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sessions = viewing.build_from_logs(
            viewing.progress_sessions, logs.messages, logs.video
        )
        assert _max_partition_rows(sessions) < 150_000 / 5


def test_duplicate_events_are_aggregated_before_join(spark):
    logs = _create_skewed_logs(spark, "id % 2")
    windows = attribution.activity_windows(logs.messages)
    assert signals.event_signals(signals.video_steps(logs.video), windows).count() == 2
