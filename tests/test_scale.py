"""Scalability tests for how much data jobs copy, shuffle and broadcast. All data is synthetic."""

from __future__ import annotations

import contextlib
import dataclasses
import importlib
import io
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from studytrail import Rules, Warehouse, read_logs, session
from studytrail.incremental import history
from studytrail.incremental.engagement import EngagementMart
from studytrail.learning import dropout, paths
from studytrail.models import attribution, marts, signals, viewing
from studytrail.operators import skew
from studytrail.privacy import erased
from studytrail.quality.checks import profile_columns
from studytrail.quality.repairs import repair_student_ids
from studytrail.sources import export_files
from studytrail.sources.csv_exports import unpack_files
from studytrail.sources.schemas import ROSTER
from studytrail.storage.table import VersionedTable
from studytrail.streaming.engagement import LiveFunnel, LiveNudges
from studytrail.streaming.video import LiveVideoAttribution, LiveViewingProgress
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    roster_row,
    create_logs,
    message,
    video_row,
    prompt_row,
    create_source_df,
    write_tables,
)

SKEW_CONF = {skew.HOT_KEY_ROWS: 200, skew.SLICE_MINUTES: 45}


def _normalized_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain()
    return re.sub(r"#\d+L?", "", output.getvalue())


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a function, recording ``capture(result, *args)`` per call."""

    def spy_on(target, name: str, capture) -> list:
        original, captured = getattr(target, name), []

        def wrapper(*args, **kwargs):
            result = original(*args, **kwargs)
            captured.append(capture(result, *args))
            return result

        monkeypatch.setattr(target, name, wrapper)
        return captured

    return spy_on


def test_recommendations_prune_long_tails_without_broadcasting_contexts(spark, watch):
    sequences = [("a", "b", "held out")] + [("b", f"usual {n}") for n in range(3)] * 12
    sequences += [("b", "both")] * 11 + [("a", "x", "both", "held out")] * 11
    for n in range(100):
        sequences += [("b", f"rare {n}"), ("a", "x", f"odd {n}", "held out")]
    rows = [
        (str(n), activity, len(sequence) - k, [*sequence, None, None][k + 1 : k + 3])
        for n, sequence in enumerate(sequences)
        for k, activity in enumerate(sequence)
    ]
    schema = "student_id string, activity_id string, from_end int, ahead array<string>"
    plans = watch(
        session, "_through_parquet", lambda _, __, df, ___: _normalized_plan(df)
    )
    depths = watch(paths, "_depths", lambda result, *_: result.where("last_id = 'b'"))
    recommendations = paths.recommend_with_hold_out(
        spark.createDataFrame(rows, schema), places=1
    ).rows
    assert_rows_equal(
        recommendations.where("student_id = '0'").select("activity_id"), [("both",)]
    )
    assert_rows_equal(depths[0].agg(F.sum("depth")), [(5,)])
    assert not re.search(
        "BroadcastHashJoin.*(last_id|student_id|BuildLeft)", "".join(plans)
    )


@pytest.mark.parametrize(("moments", "has_piles"), [(2, True), (5000, False)])
def test_sampling_detects_timestamp_skew(spark, moments, has_piles):
    events = spark.range(5000).selectExpr(
        "'s' AS student_id", f"id % {moments} AS event_ts"
    )
    with session.settings(spark, SKEW_CONF):
        assert skew.infer_slicing(events).has_piles == has_piles


@pytest.mark.parametrize("has_piles", [True, False])
def test_deduplication_adds_shuffle_only_with_timestamp_skew(
    spark, awkward_tables, has_piles
):
    logs = read_logs(spark, awkward_tables)
    with session.settings(spark, SKEW_CONF):
        slicing = dataclasses.replace(skew.infer_slicing(*logs), has_piles=has_piles)
    video = attribution.attributed_video(logs.messages, logs.video, slicing=slicing)
    assessments = attribution.attributed_assessments(
        logs.messages, logs.assessments, slicing=slicing
    )
    for df, name in (
        (video, "silver_video_events"),
        (assessments, "silver_assessment_events"),
    ):
        assert (
            bool(re.search("hashpartitioning.*event_ts", _normalized_plan(df)))
            == has_piles
        )
        assert_rows_equal(df, run_reference_query(awkward_tables, name))


def test_partition_count_scales_with_input_and_preserves_user_config(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "_INPUT_BYTES_PER_SMALL_PARTITION", 10)
    (tmp_path / "log").write_bytes(bytes(5000))
    with session.settings(spark, {"spark.sql.files.maxPartitionBytes": "1g"}):
        with session.limit_task_size(
            spark, str(tmp_path / "log"), str(tmp_path / "absent")
        ):
            assert "(id, 500)" in _normalized_plan(spark.range(9).repartition("id"))
            assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert "(id, 8)" in _normalized_plan(spark.range(9).repartition("id"))


def test_erased_students_are_excluded_without_shuffle(spark, tmp_path, awkward_tables):
    warehouse = Warehouse(spark, str(tmp_path))
    erased.add_to_erased(
        warehouse, spark.range(500).selectExpr("string(id) AS student_id")
    )
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": 1000}):
        filtered_df = erased.exclude_erased(
            warehouse, read_logs(spark, awkward_tables).video
        )
        assert "hashpartitioning" not in _normalized_plan(filtered_df)


def test_column_profiling_avoids_row_expansion(spark):
    values = [
        ("a", "a", 0.0),
        ("a", "b", -0.0),
        (None, "c", float("nan")),
        (None, "c", None),
    ]
    profile = profile_columns(
        "rows", spark.createDataFrame(values, "x string, y string, z double")
    )
    assert "Expand" not in _normalized_plan(profile)
    assert_rows_equal(profile, [("x", 4, 2, 1), ("y", 4, 0, 3), ("z", 4, 1, 2)])


@pytest.mark.parametrize(
    ("key_bytes", "is_shuffled"), [(1000, False), (100, False), (0, True)]
)
def test_small_upsert_does_not_shuffle_existing_rows(
    spark, tmp_path, monkeypatch, key_bytes, is_shuffled
):
    monkeypatch.setattr("studytrail.storage.table._SMALL_FILE_BYTES", 0)
    monkeypatch.setattr("studytrail.storage.table.BROADCAST_BYTES", key_bytes)
    table = VersionedTable(spark, str(tmp_path), key=["key"])
    original_write = VersionedTable._write
    plans = []

    def write_spy(self, df, *args, **kwargs):
        plans.append(_normalized_plan(df))
        return original_write(self, df, *args, **kwargs)

    monkeypatch.setattr(VersionedTable, "_write", write_spy)
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        for rows in (
            [("kept", 0), ("a", 0), (None, 0)],
            [("a", 1), (None, 1), ("new", 1)],
        ):
            table.upsert(spark.createDataFrame(rows, "key string, n int"))
    assert ("hashpartitioning" in plans[-1]) == is_shuffled
    assert_rows_equal(table.read(), [("kept", 0), ("a", 1), (None, 1), ("new", 1)])


@pytest.mark.parametrize("key_bytes", [1000, 100, 0])
def test_upsert_writes_new_rows_once(spark, tmp_path, monkeypatch, key_bytes):
    monkeypatch.setattr("studytrail.storage.table._SMALL_FILE_BYTES", 0)
    monkeypatch.setattr("studytrail.storage.table.BROADCAST_BYTES", key_bytes)
    table = VersionedTable(spark, str(tmp_path), key=["key"])
    expected = {}
    for n, keys in enumerate(
        [["a", None], ["a", None], ["a", "b"], [], [None, "b", "c"]]
    ):
        table.upsert(
            spark.createDataFrame([(key, n) for key in keys], "key string, n int"),
            str(n),
        )
        expected |= dict.fromkeys(keys, n)
        assert set(table.written_by(str(n)).inputFiles()) <= set(
            table.read().inputFiles()
        )
        assert_rows_equal(spark.read.parquet(table.pattern()), expected.items())
    assert len(table.folders()) <= len(expected) and not table.unused_folders()


def test_live_funnel_avoids_semi_joins_and_repeated_scans(
    spark, tmp_path, monkeypatch, watch
):
    monkeypatch.setattr("studytrail.storage.table._SMALL_FILE_BYTES", 0)
    malformed_rows = [
        prompt_row(None, "a", 0),
        prompt_row("s", None, 9),
        video_row(None, "unreadable", None),
    ]
    first_batch = [
        prompt_row("s", "a", 0),
        video_row("s", 5, 50.0),
        prompt_row("t", "a", 0),
        *malformed_rows,
    ]
    late_batch = [
        prompt_row("s", "b", 3),
        prompt_row("s", "b", 3),
        video_row("s", 5, 50.0),
        *malformed_rows,
    ]
    live = LiveFunnel(spark, str(tmp_path))
    live.merge(create_logs(spark, first_batch), "1")
    staged_plans = watch(
        session, "_through_parquet", lambda _, __, df, ___: _normalized_plan(df)
    )
    live.merge(create_logs(spark, late_batch), "2")
    assert "LeftSemi" not in "".join(staged_plans)
    assert _normalized_plan(live.engagement.changes("2")).count("FileScan") == 1
    live.merge(create_logs(spark, []), "3")
    engagement = marts.activity_engagement(create_logs(spark, first_batch + late_batch))
    assert_rows_equal(live.engagement.read(), engagement)
    assert_rows_equal(live.read(), marts.activity_funnel(engagement))


def test_history_does_not_copy_closed_windows_to_later_weeks(spark, watch):
    weeks = [(str(n), 168 * n) for n in range(20)]
    rows = [
        row
        for a, h in weeks
        for row in (prompt_row("s", a, h), video_row("s", h + 1, 9.0, activity=a))
    ]
    window_counts = watch(history, "open_windows", lambda result, *_: result.count())
    assert history.build_engagement_history(create_logs(spark, rows)).count() == 20
    assert window_counts == [39]


@pytest.mark.parametrize("has_piles", [True, False])
def test_mart_preaggregates_events_only_with_timestamp_skew(
    spark, awkward_tables, has_piles
):
    logs = read_logs(spark, awkward_tables)
    with session.settings(spark, SKEW_CONF):
        slicing = dataclasses.replace(skew.infer_slicing(*logs), has_piles=has_piles)
    mart = marts.activity_engagement(logs, slicing=slicing)
    assert (
        bool(re.search("hashpartitioning.*event_ts", _normalized_plan(mart)))
        == has_piles
    )
    assert not re.search(r"Sort \[_?student", _normalized_plan(mart))
    assert_rows_equal(
        mart, run_reference_query(awkward_tables, "gold_activity_engagement")
    )


def test_live_attribution_finds_changed_events_without_comparing_tables(
    spark, tmp_path, watch
):
    live = LiveVideoAttribution(spark, str(tmp_path))
    live.merge(
        create_logs(
            spark,
            [prompt_row("s", "a", 0), video_row("s", 1, 10.0), video_row("s", 9, 90.0)],
        ),
        "1",
    )
    plans = watch(live.result.table, "admit", lambda df, _: _normalized_plan(df))
    live.merge(
        create_logs(spark, [prompt_row("s", "b", 5), video_row("s", 1, 10.0)]), "2"
    )
    written = live.result.table.written_by("2")
    assert_rows_equal(written.select("activity_id", "progress_percent"), [("b", 90.0)])
    assert not re.search("LeftAnti|hashpartitioning.*event_ts", plans[0])


def test_live_attribution_computes_student_keys_once_per_batch(spark, tmp_path, watch):
    malformed_rows = [
        video_row(None, 1, 5.0),
        video_row("s", "unreadable", None),
        prompt_row(None, "a", 0),
    ]
    batches = [
        [
            prompt_row("s", "a", 0),
            prompt_row("t", None, 0),
            video_row("s", 1, -1.0),
            video_row("u", 3, 30.0),
            *malformed_rows,
        ],
        [
            video_row("s", 1, None),
            video_row("t", 2, 20.0),
            video_row("t", 2, 20.0),
            prompt_row("u", "b", 2),
            *malformed_rows,
        ],
        [],
    ]
    live = LiveVideoAttribution(spark, str(tmp_path / "live"))
    lookups = watch(
        VersionedTable,
        "_look_up",
        lambda _, __, keys, ___: (keys.inputFiles(), _normalized_plan(keys)),
    )
    for n, rows in enumerate(batches):
        live.merge(
            read_logs(spark, write_tables(tmp_path / f"delivery-{n}", rows)), str(n)
        )
    assert lookups and not any(
        "delivery-" in file for files, _ in lookups for file in files
    )
    assert not any("Exchange" in plan for _, plan in lookups[-2:])
    attributed_df = live.read().select("student_id", "activity_id", "progress_percent")
    assert_rows_equal(
        attributed_df, [("s", "a", -1.0), ("t", None, 20.0), ("u", "b", 30.0)]
    )


def test_live_attribution_excludes_non_prompt_messages_from_staging(spark, tmp_path):
    non_prompts = [
        message("s", "a", 1, "inbound", "text"),
        message("s", "a", 1, None, None),
    ]
    logs = create_logs(
        spark, [prompt_row("s", "a", 0), video_row("s", 2, None), *non_prompts]
    )
    batch = LiveVideoAttribution(spark, str(tmp_path)).prepare(logs)
    row_types = batch.select("message_type", "event_type")
    assert_rows_equal(row_types, [("video_link", None), (None, "video_progress")])


def test_merge_attributes_new_events_once_and_only_to_open_windows(
    spark, tmp_path, watch
):
    mart = EngagementMart(spark, str(tmp_path))
    mart.merge(create_logs(spark, [prompt_row("s", str(n), n) for n in range(20)]), "1")
    input_counts = watch(
        signals, "event_signals", lambda _, *inputs: [df.count() for df in inputs]
    )
    mart.merge(
        create_logs(spark, [prompt_row("s", "own", 30), video_row("s", 31, 50.0)]), "2"
    )
    assert input_counts == [[1, 2]]
    assert_rows_equal(
        mart.read().where("video_max_progress = 50").select("activity_id"), [("own",)]
    )


@pytest.mark.parametrize("minutes", [1, 100_000])
def test_sliced_video_signals_scan_events_once(spark, awkward_tables, minutes):
    logs = read_logs(spark, awkward_tables)
    with session.settings(spark, {**SKEW_CONF, skew.SLICE_MINUTES: minutes}):
        result = viewing.build_from_logs(
            viewing.video_signals, logs.messages, logs.video
        )
    assert _normalized_plan(result).count(
        "FileScan"
    ) == 2 and "Join" not in _normalized_plan(result)
    assert "breaks" not in _normalized_plan(result.groupBy().count())
    assert_rows_equal(
        result, run_reference_query(awkward_tables, "silver_activity_video_signals")
    )


def test_merge_with_hot_key_shuffles_existing_pairs_once(spark, tmp_path, watch):
    mart = EngagementMart(spark, str(tmp_path))
    mart.merge(create_logs(spark, [prompt_row("s", "own", 0)]), "1")
    plans = watch(
        EngagementMart,
        "_with_current_windows",
        lambda pairs, *_: _normalized_plan(pairs),
    )
    with session.settings(spark, SKEW_CONF):
        mart.merge(
            create_logs(spark, [video_row("s", n / 4, n / 4) for n in range(301)]), "2"
        )
    shuffle_keys = re.findall(r"hashpartitioning\((.*), \d+\)", plans[0])
    # The other shuffle computes the distinct students in the batch.
    assert shuffle_keys == ["student_id", "student_id"]
    assert_rows_equal(mart.read().select("video_max_progress"), [(75.0,)])


def test_unpack_files_limits_arrow_batch_size(spark, tmp_path, watch):
    def get_max_batch_size(_, files, __) -> int:
        def count_batch_rows(batches):
            return (pa.record_batch({"files": [len(batch)]}) for batch in batches)

        return (
            files.mapInArrow(count_batch_rows, "files long")
            .agg(F.max("files"))
            .first()[0]
        )

    max_batch_sizes = watch(export_files, "write_files", get_max_batch_size)
    content = "concat(id, repeat('é', 250000)) AS content"
    unpack_files(
        spark.range(0, 40, 1, 1).selectExpr("string(id) AS path", content),
        str(tmp_path),
    )
    assert max_batch_sizes[0] <= 5
    assert (tmp_path / "39").read_bytes() == ("39" + "é" * 250_000).encode()


def test_large_id_repair_shuffles_only_candidate_rows(spark):
    roster_ids = [f"S{n}" for n in range(20)] + ["t"]
    rows = [
        *map(roster_row, roster_ids),
        *(prompt_row(s.swapcase(), "a", 0) for s in roster_ids),
    ]
    logs = create_logs(spark, [*rows, prompt_row(None, "a", 0)])
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        messages = repair_student_ids(
            logs, create_source_df(spark, ROSTER, rows), 500
        ).messages
        assert re.findall(r"\w+Join", _normalized_plan(messages)) == [
            "BroadcastHashJoin",
            "SortMergeJoin",
        ]
    assert_rows_equal(messages.select("student_id"), zip([*roster_ids, None]))


def test_live_progress_reads_history_only_for_reopened_slices(spark, tmp_path, watch):
    live = LiveViewingProgress(spark, str(tmp_path))
    live.write_batch(
        live.prepare(
            create_logs(spark, [video_row("s", 0.5, 9.0), video_row("s", 0, 5.0)])
        ),
        "1",
    )
    slice_counts = watch(
        live._events, "read_keys_of", lambda _, slices, __: slices.count()
    )
    live.write_batch(
        live.prepare(create_logs(spark, [video_row("s", n, 5.0) for n in range(20)])),
        "2",
    )
    assert slice_counts == [1]
    assert_rows_equal(live.read().select("event_count", "session_count"), [(21, 2)])


def test_nudges_skip_actions_older_than_new_prompts(spark, tmp_path, watch):
    live = LiveNudges(spark, str(tmp_path))
    live.merge(
        create_logs(spark, [video_row("s", 100 * n, 1.0) for n in range(10)]), "1"
    )
    action_counts = watch(
        live, "_with_new_status", lambda _, __, actions, ___: actions.count()
    )
    rows = [
        prompt_row("s", "a", 899),
        prompt_row("s", "b", 1000),
        video_row("s", 1100, 1.0),
    ]
    live.merge(create_logs(spark, rows), "2")
    assert action_counts == [2]
    assert_rows_equal(live.read().select("activity_id"), [("b",)])


def test_dropout_features_are_aggregated_within_student_partitions(
    spark, awkward_tables
):
    cutoff = expr("TIMESTAMP_NTZ '2026-10-01 00:00:00'")
    plan = _normalized_plan(
        dropout._build_examples(read_logs(spark, awkward_tables), cutoff, Rules())
    )
    assert re.findall(r"hashpartitioning\((.*), \d+\)", plan)[0] == "student_id"


def test_write_files_does_not_copy_content_to_python_strings(spark, tmp_path, watch):
    files = spark.sql("SELECT 'empty' AS path, '' AS content")
    map_funcs = watch(type(files), "mapInArrow", lambda _, __, func, ___: func)
    export_files.write_files(files, f"file:{tmp_path}")
    batch = pa.record_batch({"path": ["large"], "content": ["é" * 4_000_000]})
    tracemalloc.start()
    try:
        list(map_funcs[0]([batch]))
        assert tracemalloc.get_traced_memory()[1] < 1_000_000
    finally:
        tracemalloc.stop()
    assert [(tmp_path / name).stat().st_size for name in ("empty", "large")] == [
        0,
        8_000_000,
    ]


def test_short_path_for_hot_key_is_ordered_in_one_shuffle(spark):
    rows = [
        prompt_row("s", "a", 0),
        prompt_row("s", "b", 50),
        *(video_row("s", n / 4, 5.0) for n in range(300)),
    ]
    with session.settings(spark, SKEW_CONF):
        student_paths = paths.build_student_paths(create_logs(spark, rows))
    assert _normalized_plan(student_paths).count("Exchange") == 1
    assert_rows_equal(
        student_paths, [("s", "a", 2, ["b", None]), ("s", "b", 1, [None, None])]
    )
