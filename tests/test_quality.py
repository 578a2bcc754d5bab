"""Tests for the output tables and return values of the data quality checks and quarantine."""

from __future__ import annotations

import pytest

from studytrail import Warehouse, read_logs, read_roster
from studytrail.quality.quarantine import split_logs, with_verdicts
from studytrail.quality.repairs import repair_student_ids
from studytrail.quality.suite import run_source_tests
from studytrail.quality.timeliness import load_volume
from studytrail.sources.schemas import ROSTER, SOURCES, VIDEO
from tests.support import (
    assert_rows_equal,
    at,
    run_reference_query,
    roster_row,
    create_logs,
    video_row,
    prompt_row,
    create_source_df,
)


def test_suite_passes_clean_sources_and_continues_after_check_errors(spark, tmp_path):
    rows = [roster_row("s"), prompt_row("s", "a", 0), video_row("s", 1, 100.0)]
    sources = {name: create_source_df(spark, name, rows) for name in SOURCES}
    warehouse = Warehouse(spark, str(tmp_path))
    assert run_source_tests(warehouse, sources).passed

    sources[VIDEO] = sources[VIDEO].drop("progress_percent")
    assert not run_source_tests(warehouse, sources).passed
    results = spark.table("quality.source_test_results")
    assert_rows_equal(results.groupBy("status").count(), [("pass", 14), ("error", 2)])


def test_split_preserves_every_row_in_clean_or_quarantine_table(
    spark, tmp_path, awkward_tables
):
    logs = read_logs(spark, awkward_tables)
    roster = read_roster(spark, awkward_tables)
    clean, rejected = split_logs(Warehouse(spark, str(tmp_path)), logs, roster)
    for source_df, clean_df, rejected_df in zip(logs, clean, rejected):
        assert_rows_equal(clean_df.union(rejected_df.drop("verdict")), source_df)


def test_verdicts_match_reference_when_unknown_students_exceed_broadcast_threshold(
    spark, awkward_tables
):
    logs = read_logs(spark, awkward_tables)
    roster = read_roster(spark, awkward_tables)
    validated_df = with_verdicts(logs, roster, broadcast_bytes=0).stacked()
    expected = run_reference_query(awkward_tables, "quarantine_bad_rows")
    assert_rows_equal(validated_df.groupBy("table_name", "verdict").count(), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_student_id_is_repaired_only_with_unique_roster_match(spark, broadcast_bytes):
    roster = create_source_df(
        spark, ROSTER, list(map(roster_row, ["S1", "S1", "AB", "ab", None]))
    )
    repairs = {" s1 ": "S1", "S1": "S1", "ab": "ab", "Ab": "Ab", "s2": "s2", None: None}
    logs = create_logs(
        spark, [video_row(student, 0, 1.0, activity=student) for student in repairs]
    )
    repaired = repair_student_ids(logs, roster, broadcast_bytes).video
    assert repaired.columns == logs.video.columns
    assert_rows_equal(repaired.select("activity_id", "student_id"), repairs.items())


def test_load_volume_flags_day_with_no_rows(spark):
    counts = {day: 4 for day in range(17)} | {15: 0, 16: 9}
    rows = [
        prompt_row("s", "a", 24 * day)
        for day, count in counts.items()
        for _ in range(count)
    ]
    anomalies = load_volume(create_logs(spark, rows)).where("status IN ('low', 'high')")
    expected = [
        (at(24 * 15).date(), 0, 4.0, "low"),
        (at(24 * 16).date(), 9, 4.0, "high"),
    ]
    assert_rows_equal(anomalies.drop("table_name"), expected)
