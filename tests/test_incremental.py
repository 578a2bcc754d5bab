"""Verify that incremental merges match a full refresh and avoid unnecessary writes."""

from __future__ import annotations

import pytest
from studytrail.incremental.engagement import EngagementMart
from studytrail.models.marts import activity_engagement
from studytrail.sources.schemas import LOGS
from studytrail.storage.table import VersionedTable
from tests.support import (
    assert_rows_equal,
    at,
    create_logs,
    video_row,
    prompt_row,
)

INITIAL_ROWS = [
    prompt_row("s", "a", 0),
    video_row("s", 5, 90.0),
    video_row("s", 300, 40.0),
    prompt_row("other", "a", 0),
]
LATE_ROWS = [
    prompt_row("s", "b", 3),
    prompt_row("s", "c", 400),
    video_row(None, 1, 1.0, activity=None),
]


def test_late_prompt_reattributes_events_for_affected_student_only(spark, tmp_path):
    mart = EngagementMart(spark, str(tmp_path))
    for rows, batch_label in (
        (INITIAL_ROWS, "first"),
        (LATE_ROWS, "late"),
        (LATE_ROWS, "late"),
        (INITIAL_ROWS, "sent again"),
    ):
        mart.merge(create_logs(spark, rows), batch_label)
    assert_rows_equal(
        mart.read(), activity_engagement(create_logs(spark, INITIAL_ROWS + LATE_ROWS))
    )
    watched_df = mart.read().where("video_max_progress IS NOT NULL")
    assert_rows_equal(
        watched_df.select("activity_id", "video_max_progress"), [("b", 90.0)]
    )
    assert mart.changes("late").where("student_id = 'other'").isEmpty()


def test_interrupted_merge_can_be_retried(spark, tmp_path, monkeypatch):
    def failing_upsert(*_):
        raise OSError("stopped")

    mart = EngagementMart(spark, str(tmp_path))
    mart.merge(create_logs(spark, INITIAL_ROWS), "first")
    rows_before = mart.read().collect()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(VersionedTable, "upsert", failing_upsert)
        mart.merge(create_logs(spark, LATE_ROWS), "late")
    assert_rows_equal(mart.read(), rows_before)
    EngagementMart(spark, str(tmp_path)).merge(create_logs(spark, LATE_ROWS), "late")
    assert_rows_equal(
        mart.read(), activity_engagement(create_logs(spark, INITIAL_ROWS + LATE_ROWS))
    )


def test_single_student_batch_reads_only_one_history_bucket(spark, tmp_path):
    initial_rows = [
        row
        for s in map(str, range(100))
        for row in (prompt_row(s, "a", 0), video_row(s, 5, 9.0))
    ]
    mart = EngagementMart(spark, str(tmp_path))
    mart.merge(create_logs(spark, initial_rows), "first")
    target_bucket = spark.sql("SELECT pmod(xxhash64('7'), 8)").first()[0]
    other_bucket_files = [
        file
        for file in tmp_path.rglob("*.parquet")
        if file.parent.name != f"bucket={target_bucket}"
    ]
    assert len(other_bucket_files) >= 14
    # Corrupt the files in all other buckets so the merge fails if it reads any of them.
    for file in other_bucket_files:
        file.write_text("not Parquet")
    mart.merge(create_logs(spark, [prompt_row("7", "b", 3)]), "late")
    upserted_df = mart.changes("late").where("weight = 1")
    assert_rows_equal(
        upserted_df.select("activity_id", "video_max_progress"),
        [("a", None), ("b", 9.0)],
    )
