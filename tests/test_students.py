"""Tests for the student roster, sampling and exports."""

from __future__ import annotations

import json
import math
from collections import Counter

import pytest

from studytrail import Warehouse, read_logs, read_roster
from studytrail.models.marts import activity_engagement
from studytrail.sources.schemas import ROSTER, ROSTER_UPDATES
from studytrail.students import outreach, roster, timeline
from tests.support import (
    assert_rows_equal,
    at,
    run_reference_query,
    roster_row,
    create_source_df,
    update,
)


def test_stale_update_does_not_restore_deleted_student(spark, tmp_path):
    current_roster = roster.CurrentRoster(spark, str(tmp_path))
    current_roster.reset(
        create_source_df(
            spark,
            ROSTER,
            [roster_row("left"), roster_row("stays"), roster_row("moves")],
        )
    )
    newer_updates = [
        update(1, "left", 9, deleted=True),
        update(2, "moves", 9, school="south"),
    ]
    older_updates = [
        update(3, "left", 5),
        update(4, "moves", 5, school="east"),
        update(5, "joins", 5),
    ]
    for batch in (newer_updates, older_updates, older_updates):
        current_roster.merge(create_source_df(spark, ROSTER_UPDATES, batch))
    assert_rows_equal(
        current_roster.read().select("student_id", "school_id", "updated_at"),
        [
            ("stays", "north", None),
            ("moves", "south", at(9)),
            ("joins", "north", at(5)),
        ],
    )


def test_history_skips_noop_updates_and_leaves_gap_while_deleted(spark, either_slicing):
    rows = [
        roster_row("s"),
        update(1, "s", 1),
        update(3, "s", 2, grade=8),
        update(2, "s", 2, grade=9),
        update(4, "s", 3, deleted=True),
        update(5, "s", 4, deleted=True),
        update(6, "s", 5, grade=8),
    ]
    history_df = roster.build_history(
        create_source_df(spark, ROSTER, rows),
        create_source_df(spark, ROSTER_UPDATES, rows),
    )
    assert_rows_equal(
        history_df.select("version", "grade", "valid_from", "valid_to", "is_current"),
        [
            (1, 7, None, at(2), False),
            (2, 8, at(2), at(3), False),
            (3, 8, at(5), None, True),
        ],
    )


@pytest.mark.parametrize("folder", ["awkward_tables", "medium_tables"])
def test_samples_ten_percent_per_stratum_regardless_of_row_order(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    roster_df = read_roster(spark, folder)
    strata = {row[0]: row[1:3] for row in run_reference_query(folder, "roster_rows")}
    stratum_sizes = Counter(strata.values())
    sample = roster.stratified_sample(roster_df, seed=1).collect()
    sample_sizes = Counter(
        strata[student] for student in {row.student_id for row in sample}
    )
    assert sample_sizes == {
        stratum: math.ceil(size / 10) for stratum, size in stratum_sizes.items()
    }
    assert_rows_equal(
        sample,
        [
            (
                row[0],
                *(key := strata[row[0]]),
                stratum_sizes[key],
                stratum_sizes[key] / sample_sizes[key],
            )
            for row in sample
        ],
    )
    assert_rows_equal(
        roster.stratified_sample(roster_df.union(roster_df).repartition(5), seed=1),
        sample,
    )
    reseeded_sample = roster.stratified_sample(roster_df, seed=2).collect()
    inclusion_probs = [1 / row.weight for row in sample]
    overlap_stddev = math.sqrt(sum(p * (1 - p) for p in inclusion_probs))
    assert len(set(reseeded_sample) & set(sample)) == pytest.approx(
        sum(inclusion_probs), abs=3 * overlap_stddev
    )


def test_reports_are_partitioned_by_school_and_exclude_phone_numbers(
    spark, tmp_path, awkward_tables
):
    engagement_df = activity_engagement(read_logs(spark, awkward_tables))
    reports_df = outreach.build_progress_reports(
        engagement_df, read_roster(spark, awkward_tables)
    )
    for _ in range(2):
        outreach.export_reports(Warehouse(spark, str(tmp_path)), reports_df)
    documents = [
        (file.parent, json.loads(line))
        for file in tmp_path.rglob("*.json")
        for line in file.read_text(encoding="utf-8").splitlines()
    ]
    students = run_reference_query(awkward_tables, "roster_rows")
    folder_school_pairs = {
        (folder, document.get("school_id")) for folder, document in documents
    }
    assert len(documents) == len(students)
    assert {folder.parent for folder, _ in documents} == {
        tmp_path / "exports/student_reports"
    }
    assert (
        len(folder_school_pairs)
        == len(dict(folder_school_pairs))
        == len({row[1] for row in students})
    )
    assert not any("parent_phone" in document for _, document in documents)


def test_multi_day_session_concurrency_peaks_at_midnight_on_subsequent_days(spark):
    sessions_df = spark.createDataFrame(
        [(at(23), at(49))], "start_ts timestamp_ntz, end_ts timestamp_ntz"
    )
    expected = [
        (at(hour).date(), int(hour == 23), 1, at(hour)) for hour in (23, 24, 48)
    ]
    assert_rows_equal(timeline.compute_peak_concurrency(sessions_df), expected)
