"""Tests for full refresh builds: published outputs, failure handling and resuming."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit, raise_error

from studytrail import Rules, Warehouse
from studytrail.models.jobs import silver_activity_windows
from studytrail.plans import jobs, layers
from studytrail.plans.build import BuildError, build
from studytrail.quality.reconciliation import reconcile_engagement
from studytrail.sources.jobs import load_csv_messages
from studytrail.sources.schemas import MESSAGES, ROSTER, SOURCES, VIDEO
from studytrail.sources.tables import read_sources
from tests.support import (
    assert_rows_equal,
    assessment_row,
    run_reference_query,
    roster_row,
    video_row,
    prompt_row,
    create_source_df,
)

ROWS = [
    roster_row("s"),
    prompt_row("s", "a", 0),
    video_row("s", 1, 90.0, activity="a"),
    assessment_row("s", 2, "quiz", "completed", activity="a"),
]


@pytest.fixture
def sources(spark):
    return {name: create_source_df(spark, name, ROWS) for name in SOURCES}


def test_failure_skips_downstream_models_and_resume_reuses_built_models(
    spark, tmp_path, sources
):
    warehouse = Warehouse(spark, str(tmp_path))
    failing_df = sources[VIDEO].where(raise_error("the source is down").isNull())
    failed_run = build(warehouse, {**sources, VIDEO: failing_df})
    assert failed_run.status["bronze_bq_video_events"] == "failed"
    assert failed_run.status[layers.ASSESSMENT_SIGNALS] == "built"
    assert {
        failed_run.status[name] for name in (layers.VIDEO_SIGNALS, layers.FUNNEL)
    } == {"skipped"}
    with pytest.raises(BuildError, match="bronze_bq_video_events"):
        failed_run.checked()

    bronze_files = failed_run.read("bronze_bq_messages").inputFiles()
    resumed_run = build(Warehouse(spark, str(tmp_path)), sources).checked()
    assert resumed_run.read("bronze_bq_messages").inputFiles() == bronze_files
    assert_rows_equal(spark.table(f"gold.{layers.CUMULATIVE}"), [("s", 1, 1, 0)])

    files_before = set(tmp_path.rglob("*"))
    assert (
        build(warehouse, sources, run_id=failed_run.run_id).status[layers.FUNNEL]
        == "kept"
    )
    assert set(tmp_path.rglob("*")) == files_before


def test_new_run_overwrites_bronze_schema_and_refreshes_views(spark, tmp_path, sources):
    warehouse = Warehouse(
        spark, str(tmp_path), {"bronze": "raw", "silver": " refined "}
    )
    models = layers.with_upstream([layers.WINDOWS])
    assert [model.name for model in models] == ["bronze_bq_messages", layers.WINDOWS]
    build(warehouse, sources, models).checked()
    updated_df = create_source_df(
        spark, MESSAGES, [prompt_row("t", "b", 0)]
    ).withColumn("channel", lit("sms"))
    build(warehouse, {MESSAGES: updated_df}, models).checked()
    assert spark.catalog.getTable(f"refined.{layers.WINDOWS}").tableType == "VIEW"
    assert_rows_equal(
        spark.table(f"refined.{layers.WINDOWS}").select("student_id"), [("t",)]
    )
    assert_rows_equal(
        spark.table("raw.bronze_bq_messages").select("channel"), [("sms",)]
    )


def test_rejects_unknown_model():
    with pytest.raises(ValueError, match=ROSTER):
        layers.with_upstream([ROSTER])


def test_reconciliation_detects_duplicate_rows_and_value_mismatches(
    spark, tmp_path, sources
):
    run = build(Warehouse(spark, str(tmp_path)), sources).checked()
    mart_df = run.read(layers.ENGAGEMENT).withColumn("video_max_progress", lit(10.0))
    duplicated_df = mart_df.union(mart_df)
    report_df = reconcile_engagement(
        lambda name: duplicated_df if name == layers.ENGAGEMENT else run.read(name)
    )
    mismatches_df = report_df.where("differing_pairs > 0")
    assert_rows_equal(
        mismatches_df, [("row_count", 1, 1), ("video_max_progress", 1, 1)]
    )


def test_gold_built_from_silver_views_matches_reference(
    spark, tmp_path, awkward_tables
):
    warehouse = Warehouse(spark, str(tmp_path))
    non_gold_models = [
        model.name for model in layers.all_models() if model.layer != "gold"
    ]
    build(
        warehouse, read_sources(spark, awkward_tables), selected=non_gold_models
    ).checked()
    mart_df = (
        build(warehouse, {}, selected=[layers.ENGAGEMENT])
        .checked()
        .read(layers.ENGAGEMENT)
    )
    assert_rows_equal(mart_df, run_reference_query(awkward_tables, layers.ENGAGEMENT))


def test_resume_rebuilds_models_affected_by_rule_changes(spark, tmp_path, sources):
    warehouse = Warehouse(spark, str(tmp_path))
    build(
        warehouse,
        sources,
        layers.override_model(layers.all_models(), layers.FUNNEL, None),
    )
    resumed_run = build(
        warehouse, sources, layers.all_models(Rules(report_grade=8))
    ).checked()
    assert resumed_run.status["bronze_crm_students"] == "kept"
    assert resumed_run.read(layers.CUMULATIVE).isEmpty()


def test_view_change_propagates_to_gold_and_view_failure_skips_gold(
    spark, awkward_tables
):
    actual = {
        row[:2]: row[2:]
        for row in jobs.build_selected_models(spark, awkward_tables).collect()
    }
    row_counts = {
        name: count
        for name, _, _, count in run_reference_query(awkward_tables, "build_all_models")
    }
    gold_models = {layers.ENGAGEMENT, layers.FUNNEL, layers.CUMULATIVE}
    expected = {(1, name): ("built", count) for name, count in row_counts.items()}
    expected[1, layers.FUNNEL] = "unselected", None
    non_null_keys = [
        key
        for key in run_reference_query(awkward_tables, layers.SPINE)
        if None not in key
    ]
    row_counts |= dict.fromkeys([layers.SPINE, layers.ENGAGEMENT], len(non_null_keys))
    row_counts[layers.FUNNEL] = len({activity for _, activity in non_null_keys})
    second_run_status = dict.fromkeys({layers.SPINE, *gold_models}, "built")
    third_run_status = {
        **dict.fromkeys(
            [layers.WINDOWS, layers.ASSESSMENT_EVENTS, layers.ASSESSMENT_SIGNALS],
            "built",
        ),
        **dict.fromkeys({layers.VIDEO_SIGNALS, *gold_models}, "skipped"),
        layers.VIDEO_EVENTS: "failed",
    }
    for run_number, status in ((2, second_run_status), (3, third_run_status)):
        expected |= {
            (run_number, name): (status.get(name, "unselected"), row_counts[name])
            for name in row_counts
        }
    assert actual == expected


def test_csv_load_does_not_affect_views_from_other_jobs(spark, awkward_tables):
    count_before = silver_activity_windows(spark, awkward_tables).count()
    load_csv_messages(spark, awkward_tables)
    assert spark.table(f"silver.{layers.WINDOWS}").count() == count_before


def test_partial_build_does_not_read_views_from_other_jobs(
    spark, tmp_path, sources, awkward_tables
):
    warehouse = Warehouse(spark, str(tmp_path))
    expected = build(warehouse, sources).checked().read(layers.ENGAGEMENT).collect()
    silver_activity_windows(spark, awkward_tables)
    partial_run = build(warehouse, {}, selected=[layers.ENGAGEMENT]).checked()
    assert_rows_equal(partial_run.read(layers.ENGAGEMENT), expected)
