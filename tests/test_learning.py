"""Validate the ML models against brute-force solutions, holdout data and simulated effects."""

from __future__ import annotations

import itertools
import json
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, when

from studytrail import Logs, read_logs, read_roster
from studytrail.functions.times import time_literal
from studytrail.learning import dropout, help_messages, jobs, quiz_completion, segments
from studytrail.learning.paths import recommend_with_hold_out, build_student_paths
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from tests.support import (
    assert_rows_equal,
    run_reference_query,
    create_logs,
    message,
    video_row,
    prompt_row,
    write_tables,
)

RATES_SCHEMA = (
    "reply_rate double, watch_rate double, quiz_rate double, project_rate double"
)


def _cut(data_dir: str):
    return run_reference_query(data_dir, "log_rows", "SELECT max(loaded_at) FROM {}")[
        0
    ][0] - timedelta(days=28)


def _area_under_roc(predictions) -> float:
    labels = np.array([row.label == 1 for row in predictions])
    ranks = pd.Series([row.probability for row in predictions]).rank()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def _assert_quality(spark, predictions, model_name: str, min_auc: float) -> None:
    assert all(0 <= row.probability <= 1 for row in predictions)
    reported_auc = spark.table(f"learning.{model_name}_quality").first().area_under_roc
    assert (
        min_auc
        <= _area_under_roc(predictions)
        == pytest.approx(reported_auc, abs=0.005)
    )


def _activity_sequences(data_dir: str) -> dict[str, list[str]]:
    sequences_sql = """
        SELECT student_id, list(activity_id ORDER BY window_start_ts) FROM {}
        WHERE video_max_progress > 0 OR quiz_is_completed = 1 OR project_is_completed = 1
        GROUP BY student_id"""
    return dict(run_reference_query(data_dir, "prompted_engagement", sequences_sql))


def _reassign_student_ids_from(logs: Logs, cutoff) -> Logs:
    """Replace the student and activity IDs of non-outbound events at or after ``cutoff``."""
    is_future = col("happened_at") >= time_literal(cutoff)
    should_reassign = is_future & ~col("direction").eqNullSafe("outbound")
    id_columns = {
        name: when(should_reassign, "other").otherwise(col(name))
        for name in STUDENT_ACTIVITY_KEY
    }
    return Logs.from_stacked(
        logs.with_times().stacked().withColumns(id_columns).drop("happened_at")
    )


def test_follow_on_values_match_linear_system_solution(
    spark, awkward_tables, either_slicing
):
    paths = _activity_sequences(awkward_tables).values()
    student_counts = Counter(activity for path in paths for activity in path)
    exit_counts = Counter(path[-1] for path in paths)
    index_of = list(student_counts).index
    transition_matrix = np.zeros((len(student_counts), len(student_counts)))
    for a, b in (
        transition for path in paths for transition in itertools.pairwise(path)
    ):
        transition_matrix[index_of(a), index_of(b)] += 1 / student_counts[a]
    values = np.linalg.solve(
        np.eye(len(student_counts)) - 0.85 * transition_matrix,
        transition_matrix.sum(axis=1),
    )
    assert_rows_equal(
        jobs.activity_follow_on_value(spark, awkward_tables),
        [
            (a, student_counts[a], exit_counts[a], float(values[index_of(a)]))
            for a in student_counts
        ],
    )


def test_ability_and_difficulty_match_ridge_regression(
    spark, awkward_tables, either_slicing
):
    quiz_scores_sql = (
        "FROM {} WHERE assessment_type = 'quiz' AND percentage IS NOT NULL"
    )
    scores = run_reference_query(awkward_tables, "score_percentages", quiz_scores_sql)
    entity_pairs = [{("student", row[0]), ("activity", row[1])} for row in scores]
    entities = sorted(set().union(*entity_pairs))
    design = np.array(
        [[entity in pair for entity in entities] for pair in entity_pairs], float
    )
    percents = np.array([row[3] for row in scores])
    normal_matrix = design.T @ design + 5 * np.eye(len(entities))
    adjusted_scores = percents.mean() + np.linalg.solve(
        normal_matrix, design.T @ (percents - percents.mean())
    )
    assert_rows_equal(
        jobs.ability_and_difficulty(spark, awkward_tables),
        [
            (
                *entity,
                int(indicator.sum()),
                float(indicator @ percents / indicator.sum()),
                float(score),
            )
            for entity, indicator, score in zip(entities, design.T, adjusted_scores)
        ],
    )


def test_quiz_predictions_cover_holdout_windows_without_leakage(spark, awkward_tables):
    cutoff = _cut(awkward_tables)
    predictions = jobs.predict_quiz_completion(spark, awkward_tables).collect()
    holdout_sql = f"""
        SELECT student_id, activity_id, window_start_ts, quiz_is_completed FROM {{}}
        WHERE window_start_ts >= '{cutoff}'"""
    assert_rows_equal(
        [row[:4] for row in predictions],
        run_reference_query(awkward_tables, "prompted_engagement", holdout_sql),
    )
    assert all(0 <= row.probability <= 1 for row in predictions)

    logs = read_logs(spark, awkward_tables)
    original_df, reassigned_df = (
        quiz_completion.build_quiz_examples(variant).where(
            col("window_start_ts") <= time_literal(cutoff)
        )
        for variant in (logs, _reassign_student_ids_from(logs, cutoff))
    )
    assert original_df.drop("label").exceptAll(reassigned_df.drop("label")).isEmpty()


def test_dropout_predictions_cover_active_students_without_leakage(
    spark, awkward_tables
):
    cutoff = _cut(awkward_tables)
    predictions = jobs.predict_dropout(spark, awkward_tables).collect()
    active_students_sql = f"""
        SELECT student_id, (max(action_ts) < '{cutoff}')::INT FROM {{}} GROUP BY student_id
        HAVING bool_or(action_ts >= '{cutoff - timedelta(days=28)}' AND action_ts < '{cutoff}')"""
    assert_rows_equal(
        [row[:2] for row in predictions],
        run_reference_query(awkward_tables, "student_actions", active_students_sql),
    )
    assert all(0 <= row.probability <= 1 for row in predictions)

    reassigned_df = dropout.predict_dropout(
        _reassign_student_ids_from(read_logs(spark, awkward_tables), cutoff)
    ).rows
    assert_rows_equal(
        reassigned_df, [(row.student_id, 1, row.probability) for row in predictions]
    )


@pytest.mark.parametrize(
    ("name", "at_least"), [("quiz_completion", 0.65), ("dropout", 0.75)]
)
def test_holdout_auc_meets_threshold(spark, medium_tables, name, at_least):
    predictions = getattr(jobs, f"predict_{name}")(spark, medium_tables).collect()
    _assert_quality(spark, predictions, name, at_least)


def test_dropout_watchlist_backtest_meets_auc_threshold(spark, medium_tables):
    historical_logs = read_logs(spark, medium_tables).where(
        col("loaded_at") <= time_literal(_cut(medium_tables))
    )
    watchlist = dropout.build_dropout_watchlist(
        historical_logs, read_roster(spark, medium_tables)
    ).collect()
    retained_sql = f"SELECT student_id FROM {{}} WHERE action_ts >= '{historical_logs.latest_load()}'"
    retained_ids = {
        student
        for (student,) in run_reference_query(
            medium_tables, "student_actions", retained_sql
        )
    }
    outcomes = {
        row.student_id: Row(
            label=int(row.student_id not in retained_ids), probability=row.probability
        )
        for row in watchlist
    }
    assert len(outcomes) == len(watchlist)
    assert _area_under_roc(outcomes.values()) >= 0.75


def test_help_detection_uses_only_message_text(spark, medium_tables):
    predictions = jobs.detect_help_messages(spark, medium_tables).collect()
    holdout_sql = """
        SELECT DISTINCT student_id, happened_at, (message_type = 'help')::INT, document ->> 'text'
        FROM (
            SELECT *, try_cast(payload AS JSON) AS document, max(loaded_at) OVER () AS latest
            FROM {} WHERE table_name = 'bq_messages'
        )
        WHERE direction = 'inbound' AND message_type IN ('help', 'text') AND student_id IS NOT NULL
            AND json_type(document, 'text') = 'VARCHAR'
            AND happened_at >= latest - INTERVAL 28 DAY"""
    assert_rows_equal(
        [row[:4] for row in predictions],
        run_reference_query(medium_tables, "log_rows", holdout_sql),
    )
    assert len({row[3:] for row in predictions}) == len(
        {row.message_text for row in predictions}
    )
    _assert_quality(spark, predictions, "help_detection", 0.85)


def _chat_message(
    student: str, activity: str, hours: float, message_type: str, text: str
):
    """Build an inbound chat message row. All message text in these tests is synthetic."""
    return message(
        student, activity, hours, "inbound", message_type, json.dumps({"text": text})
    )


def test_help_detection_does_not_truncate_long_messages(spark):
    rows = [_chat_message(str(n), "a", 0, "help", "it is stuck") for n in range(20)]
    rows += [_chat_message(str(n), "a", 0, "text", "it is fun") for n in range(20)]
    rows += [
        _chat_message(suffix, "a", 1000, "text", "so " * 6000 + suffix)
        for suffix in ("stuck", "fun")
    ]
    predictions_df = help_messages.detect_help(create_logs(spark, rows).messages).rows
    classified_df = predictions_df.select("student_id", col("probability") > 0.5)
    assert_rows_equal(classified_df, [("stuck", True), ("fun", False)])


def test_single_class_training_data_falls_back_to_smoothed_base_rate(spark):
    rows = [_chat_message("s", "a", hour, "text", "fine") for hour in (0, 1, 1000)]
    result = help_messages.detect_help(create_logs(spark, rows).messages)
    assert_rows_equal(result.rows.select("probability"), [(0.25,)])
    assert result.quality["area_under_roc"] is None


def test_help_themes_capture_complaints_and_ignore_greetings(spark):
    openings = itertools.product(
        ["hello", "dear teacher", ""], ["the clip", "my quiz", "page two"]
    )
    templates = [
        ("video", "help", "will not open"),
        ("maths", "help", "makes no sense"),
    ]
    templates += [("video", "text", "was good fun"), ("maths", "text", "is done")]
    rows = [
        _chat_message(
            str(n), activity, 0, message_type, f"{greeting}, {subject} {ending}!"
        )
        for n, (greeting, subject) in enumerate(openings)
        for activity, message_type, ending in templates
    ]
    rows += [
        _chat_message("0", "maths", 1, "help", "Will NOT open"),
        _chat_message("0", "art", 2, "help", "?"),
    ]
    assert_rows_equal(
        help_messages.extract_help_themes(create_logs(spark, rows).messages),
        [
            ("will not open", 10, "video", 9, 9, 9 - 9 * 10 / 20, 1),
            ("will not open", 10, "maths", 1, 1, 1 - 10 * 10 / 20, 2),
            ("makes no sense", 9, "maths", 9, 9, 9 - 10 * 9 / 20, 1),
            (None, 1, "art", 1, 1, 1 - 1 * 1 / 20, 1),
        ],
    )


def test_segments_are_compact_and_deterministic(spark, medium_tables):
    segments_df = jobs.student_segments(spark, medium_tables)
    rates_sql = """
        SELECT student_id, avg(has_any_inbound), avg((video_max_progress >= 80 IS TRUE)::INT),
            avg(quiz_is_completed), avg(project_is_completed)
        FROM {} WHERE is_reached = 1 GROUP BY student_id"""
    assert_rows_equal(
        segments_df.drop("segment"),
        run_reference_query(medium_tables, "gold_activity_engagement", rates_sql),
    )
    points = segments_df.drop("student_id").toPandas().set_index("segment")
    within_cluster_sse = (
        ((points - points.groupby("segment").transform("mean")) ** 2).to_numpy().sum()
    )
    assert set(points.index) == set(range(5))
    assert within_cluster_sse <= 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
    assert_rows_equal(
        segments.segment_students(segments_df.drop("segment").repartition(7)),
        segments_df,
    )


@pytest.mark.parametrize("different", [0, 1, 3, 5, 6])
def test_segment_count_is_capped_by_distinct_points(spark, different):
    points = [(0.0, 0.0, 0.0, 10.0**-n) for n in range(different)] * 3
    assignments = (
        segments.segment_students(spark.createDataFrame(points, RATES_SCHEMA))
        .distinct()
        .collect()
    )
    assert len(assignments) == different
    assert {row.segment for row in assignments} == set(range(min(different, 5)))


@pytest.mark.parametrize("folder", ["awkward_tables", "medium_tables"])
def test_recommendations_rank_unseen_activities_and_report_correct_hit_rates(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    paths = _activity_sequences(data_dir)
    held_out = {
        student: path.pop() for student, path in paths.items() if len(path) >= 3
    }
    activity_counts = Counter(activity for path in paths.values() for activity in path)
    popularity_ranking = sorted(
        activity_counts, key=lambda activity: (-activity_counts[activity], activity)
    )
    recommendations = defaultdict(dict)
    for student, rank, activity, target in jobs.recommend_activities(
        spark, data_dir
    ).collect():
        assert target == held_out[student]
        recommendations[student][activity] = rank
    transition_counts = defaultdict(Counter)
    for path, distance in itertools.product(paths.values(), (1, 2)):
        for source, successor in zip(path, path[distance:]):
            transition_counts[source, distance][successor] += 1

    def score(student: str, candidate: str) -> float:
        lagged_counts = (
            (transition_counts[paths[student][-lag], lag], lag) for lag in (1, 2)
        )
        return sum(
            counts[candidate] / (counts.total() + 10) / lag
            for counts, lag in lagged_counts
        )

    hits = baseline_hits = 0
    for student, target in held_out.items():
        candidates = [
            activity
            for activity in popularity_ranking
            if activity not in paths[student]
        ]
        assert sorted(recommendations[student].values()) == list(
            range(1, len(candidates[:5]) + 1)
        )
        top_candidates = sorted(
            candidates, key=lambda candidate: -score(student, candidate)
        )[:5]
        assert (
            sorted(recommendations[student], key=recommendations[student].get)
            == top_candidates
        )
        hits += target in recommendations[student]
        baseline_hits += target in candidates[:5]
    expected_metrics = [
        (float(len(held_out)), hits / len(held_out), baseline_hits / len(held_out))
    ]
    assert_rows_equal(spark.table("learning.recommendations_quality"), expected_metrics)
    assert folder == "awkward_tables" or hits >= 2 * baseline_hits


def test_held_out_activities_do_not_leak_into_recommendations(spark):
    def get_recommendations(held_out: str):
        paths = {
            **{f"s{n}": f"ab{held_out}" for n in range(4)},
            "t": "bx",
            "u": "yz",
            "v": "y",
        }
        interactions = [
            (s, activity, 10 * n) for s in paths for n, activity in enumerate(paths[s])
        ]
        rows = [
            row
            for s, a, hour in interactions
            for row in (prompt_row(s, a, hour), video_row(s, hour, 5.0))
        ]
        recommendations_df = recommend_with_hold_out(
            build_student_paths(create_logs(spark, rows))
        ).rows
        return recommendations_df.select("place", "activity_id").distinct()

    for held_out in "yz":
        assert_rows_equal(get_recommendations(held_out), [(1, "x"), (2, "y"), (3, "z")])


def test_uplift_recovers_simulated_effect_despite_confounding(spark, tmp_path):
    rng, rows = random.Random(8), []
    for student in map(str, range(6000)):
        is_engaged = rng.random() < 0.5
        is_reminded = rng.random() < (0.15 if is_engaged else 0.85)
        rows += [prompt_row(student, "first", 0), prompt_row(student, "second", 30)]
        rows += [video_row(student, 1, 90.0)] * is_engaged + [
            prompt_row(student, "second", 54)
        ] * is_reminded
        if rng.random() < (0.7 if is_engaged else 0.1 + 0.2 * is_reminded):
            rows.append(video_row(student, 60, 50.0))
    uplift_df = jobs.reminder_uplift(spark, write_tables(tmp_path, rows))
    track_record_rows = uplift_df.where(
        "level = 'track_record' AND outcome = 'watched'"
    ).collect()
    assert {
        row.group_value: (row.uplift, row.is_worth_sending) for row in track_record_rows
    } == {
        "watches rarely": (pytest.approx(0.2, abs=0.05), True),
        "watches often": (pytest.approx(0.0, abs=0.05), False),
    }


@pytest.mark.parametrize("effect", [0.0, 0.2])
def test_uplift_is_not_biased_by_actions_before_reminder(spark, tmp_path, effect):
    rng, rows = random.Random(5), []
    for student in map(str, range(8000)):
        action_hour = rng.uniform(25, 70) if rng.random() < 0.5 else None
        reminder_hour = rng.choice([30, 44, None, None])
        if reminder_hour and not (action_hour and action_hour < reminder_hour):
            rows.append(prompt_row(student, "a", reminder_hour))
            # Share of students still inactive at reminder time who would never act without one.
            never_active_share = 1 / (1 + (70 - reminder_hour) / 45)
            action_hour = action_hour or (
                reminder_hour + 1
                if rng.random() < effect / never_active_share
                else None
            )
        rows += [
            prompt_row(student, "a", 0),
            *([video_row(student, action_hour, 50.0)] if action_hour else []),
        ]
    uplift_df = jobs.reminder_uplift(spark, write_tables(tmp_path, rows))
    total = uplift_df.where("level = 'total' AND outcome = 'watched'").first()
    assert total.uplift == pytest.approx(effect, abs=2 * total.standard_error)
    assert total.standard_error < 0.02


def test_help_themes_include_low_volume_activity(spark):
    rows = [
        _chat_message(str(n), "maths", 0, "help", "fractions confuse me")
        for n in range(4)
    ]
    rows += [
        _chat_message(str(n), "video", 0, "help", "will not open") for n in range(2000)
    ]
    themes_df = help_messages.extract_help_themes(create_logs(spark, rows).messages)
    assert_rows_equal(
        themes_df.select("theme", "activity_id"),
        [("fractions confuse me", "maths"), ("will not open", "video")],
    )


def test_rare_successor_ranks_above_unrelated_popular_activities(spark):
    paths = [("a", "usual")] * 99 + [("a", "rare"), ("first", "a", "held out")]
    paths += [(f"popular {n % 6}",) for n in range(60)]
    interactions = [
        (str(n), activity, 10 * k)
        for n, path in enumerate(paths)
        for k, activity in enumerate(path)
    ]
    rows = [
        row
        for s, a, hour in interactions
        for row in (prompt_row(s, a, hour), video_row(s, hour, 5.0))
    ]
    recommendations_df = recommend_with_hold_out(
        build_student_paths(create_logs(spark, rows))
    ).rows
    assert_rows_equal(
        recommendations_df.where("place < 3").select("place", "activity_id"),
        [(1, "usual"), (2, "rare")],
    )
