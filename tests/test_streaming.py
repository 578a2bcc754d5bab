"""Tests that live tables are correct after every micro-batch, despite late data and restarts."""

from __future__ import annotations

import itertools
import os

import pytest
from pyspark.errors import StreamingQueryException

from studytrail.sources.csv_exports import CsvExports
from studytrail.sources.schemas import LOGS, MESSAGES, VIDEO
from studytrail.streaming.aggregates import LiveMessageSignals
from studytrail.streaming.csv_ingest import LiveCsvIngest
from studytrail.streaming.engagement import LiveFunnel, LiveNudges
from studytrail.streaming.live_table import stream_logs
from studytrail.streaming.video import LiveVideoAttribution, LiveViewingProgress
from tests.support import (
    assert_rows_equal,
    at,
    write_files,
    message,
    video_row,
    prompt_row,
    create_source_df,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the inbox and restarts a live table to process them."""
    batch_ids = itertools.count()

    def deliver_batch(table_cls, *rows):
        batch_id = next(batch_ids)
        for log in set(LOGS) & {table for table, _ in rows}:
            create_source_df(spark, log, rows).coalesce(1).write.parquet(
                f"{tmp_path}/inbox/{log}/{batch_id}"
            )
        live_table = table_cls(spark, f"{tmp_path}/live")
        live_table.catch_up(stream_logs(spark, f"{tmp_path}/inbox"))
        return live_table.read()

    return deliver_batch


def crash_before_checkpoint(table_cls):
    """Return a subclass that fails after writing a batch, before the checkpoint is committed."""

    class FailingLiveTable(table_cls):
        def write_batch(self, batch_df, label):
            super().write_batch(batch_df, label)
            raise OSError("stopped")

    return FailingLiveTable


def test_replayed_batch_is_not_double_counted(deliver):
    deliver(LiveMessageSignals, prompt_row("s", "a", 10))
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(crash_before_checkpoint(LiveMessageSignals), prompt_row("s", "a", 2))
    signals_df = deliver(LiveMessageSignals, prompt_row("s", "a", 10))
    assert_rows_equal(
        signals_df.select("total_messages", "first_message_ts"), [(3, at(2))]
    )


def test_running_stream_processes_new_files(spark, tmp_path):
    live_table = LiveMessageSignals(spark, f"{tmp_path}/live")
    query = live_table.start(
        stream_logs(spark, f"{tmp_path}/inbox"), every="200 milliseconds"
    )
    try:
        for batch_id in (1, 2):
            batch_df = create_source_df(
                spark, MESSAGES, [prompt_row("s", "a", batch_id)]
            )
            batch_df.write.parquet(f"{tmp_path}/inbox/{MESSAGES}/{batch_id}")
            # The first call may return based on a file listing that started before the write.
            query.processAllAvailable()
            query.processAllAvailable()
            assert_rows_equal(live_table.read().select("total_messages"), [(batch_id,)])
    finally:
        query.stop()


def test_late_prompts_attribute_reattribute_and_retract_events(deliver):
    def update_attribution(*rows):
        return deliver(LiveVideoAttribution, *rows).select(
            "activity_id", "progress_percent"
        )

    assert_rows_equal(update_attribution(video_row("s", 200, -1.0)), [])
    assert_rows_equal(
        update_attribution(prompt_row("s", "a", 100), video_row("s", 200, None)),
        [("a", -1.0)],
    )
    assert_rows_equal(update_attribution(prompt_row("s", "b", 150)), [("b", -1.0)])
    assert_rows_equal(
        update_attribution(prompt_row("s", "a", 0), prompt_row("s", "b", 1)), []
    )


def test_update_preserves_events_of_other_students_in_same_bucket(deliver, monkeypatch):
    monkeypatch.setattr("studytrail.storage.table._DEFAULT_BUCKETS", 1)
    deliver(LiveVideoAttribution, prompt_row("s", "a", 0), video_row("s", 5, 50.0))
    events_df = deliver(LiveVideoAttribution, prompt_row("t", "b", 1))
    assert_rows_equal(events_df.select("student_id", "activity_id"), [("s", "a")])


def test_late_events_are_ordered_by_event_time(deliver):
    def update_progress(*rows):
        return deliver(LiveViewingProgress, *rows).drop("student_id", "activity_id")

    assert_rows_equal(
        update_progress(video_row("s", 1, 10.0), video_row("s", 9, 30.0)),
        [(2, 1, 30.0, at(9), 30.0)],
    )
    assert_rows_equal(
        update_progress(video_row("s", 5, 80.0), video_row("s", 9, 30.0)),
        [(3, 2, 80.0, at(9), 30.0)],
    )


def test_funnel_counts_decrease_when_late_prompt_reattributes_events(deliver):
    def update_funnel(*rows):
        return deliver(LiveFunnel, *rows).select(
            "activity_id", "students_watched_video"
        )

    assert_rows_equal(
        update_funnel(prompt_row("s", "a", 0), video_row("s", 5, 50.0, activity="a")),
        [("a", 1)],
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(crash_before_checkpoint(LiveFunnel), prompt_row("s", "b", 3))
    assert_rows_equal(update_funnel(), [("a", 0), ("b", 1)])


def test_alerts_fire_as_event_time_advances_and_are_corrected_by_late_data(deliver):
    def update_alerts(*rows):
        return deliver(LiveNudges, *rows).select("student_id", "due_ts")

    assert_rows_equal(
        update_alerts(
            *(prompt_row(student, "a", 10) for student in "stu"),
            video_row("u", 57, 1.0),
        ),
        [],
    )
    assert_rows_equal(
        update_alerts(video_row("s", 58, 1.0)), [("s", at(58)), ("t", at(58))]
    )
    late_rows = message("t", "b", 10, "inbound", "text", loaded=90), prompt_row(
        "u", "a", 0, loaded=90
    )
    assert_rows_equal(update_alerts(*late_rows), [("s", at(58)), ("u", at(48))])


def test_ingests_files_exactly_once_regardless_of_age_and_reports_failures(
    spark, tmp_path
):
    first_batch = {"a": "student_id\ns\ns\n", "b": "student_id\ntoo,long\n"}
    for batch in (first_batch, {"c": "student_id\nt\n"}, {}):
        files = {f"{school}/{VIDEO}.csv": content for school, content in batch.items()}
        folder = write_files(tmp_path / "exports", files)
        if "c" in batch:
            os.utime(f"{folder}/c/{VIDEO}.csv", (1e9, 1e9))
        live_table = LiveCsvIngest(spark, str(tmp_path / "live"), VIDEO)
        live_table.catch_up(folder)
    assert_rows_equal(live_table.read().select("student_id"), [("s",), ("s",), ("t",)])
    assert_rows_equal(
        live_table.report().select("status"), [("loaded",), ("failed",), ("loaded",)]
    )


def test_streaming_matches_batch_for_special_character_paths_and_empty_files(
    spark, tmp_path
):
    batches = [
        ["a", "b", "br[1]", "{a,b}", "empty"],
        ["*", "?", "drop-2026-07-06T10:00", "_hidden"],
    ]
    for batch in batches:
        files = {
            f"{name}/{VIDEO}.csv": "student_id\ns\n" * (name != "empty")
            for name in batch
        }
        folder = write_files(tmp_path / "exports", files)
        live_table = LiveCsvIngest(spark, str(tmp_path / "live"), VIDEO)
        live_table.catch_up(folder)
    batch_exports = CsvExports.find(spark, folder)
    assert live_table.read().count() == 8
    assert_rows_equal(live_table.read(), batch_exports.read(VIDEO))
    assert_rows_equal(live_table.report(), batch_exports.report())
