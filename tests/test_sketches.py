"""Tests comparing sketch estimates with exact results, including groups above sketch capacity."""

from __future__ import annotations

import bisect
import itertools
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import rand

from studytrail import Logs
from studytrail.sketches import counts, jobs, overlap
from tests.support import assert_rows_equal, run_reference_query


def test_reach_is_exact_for_small_groups_at_every_level(spark, awkward_tables):
    exact_sql = """
        SELECT ['activity_week', 'activity', 'week', 'total'][1 + grouping(activity_id, week)],
            activity_id, week, count(*), count(DISTINCT student_id)
        FROM (SELECT *, date_trunc('week', loaded_at)::DATE AS week FROM {})
        WHERE student_id IS NOT NULL AND activity_id IS NOT NULL
        GROUP BY CUBE (activity_id, week)"""
    expected = run_reference_query(awkward_tables, "log_rows", exact_sql)
    assert_rows_equal(jobs.approx_activity_reach(spark, awkward_tables), expected)


def test_reach_for_large_groups_is_within_tolerance_and_ignores_duplicates(spark):
    df = spark.range(120_000).selectExpr(
        "string(id % 50000) AS student_id",
        "string(id div 40000) AS activity_id",
        "TIMESTAMP_NTZ '2026-08-03 00:00:00' AS loaded_at",
    )
    baseline = counts.estimate_reach(
        counts.build_reach_sketches(Logs(df, df.limit(0), df.limit(0)))
    )
    with_duplicates = counts.estimate_reach(
        counts.build_reach_sketches(Logs(df.repartition(3), df, df))
    )
    for row in baseline.collect():
        exact = 40_000 if row.activity_id else 50_000
        assert row.students_estimate == pytest.approx(exact, rel=0.05)
    assert_rows_equal(with_duplicates.drop("row_count"), baseline.drop("row_count"))


@pytest.mark.parametrize("folder", ["awkward_tables", "medium_tables"])
def test_quantiles_are_observed_values_within_rank_tolerance(spark, request, folder):
    def nan_to_inf(value: float) -> float:
        return math.inf if math.isnan(value) else value

    folder = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for _, activity, _, _, progress, *_ in run_reference_query(folder, "video_rollup"):
        if activity is not None and progress is not None:
            bisect.insort(groups[activity], nan_to_inf(progress))
            bisect.insort(groups[None], nan_to_inf(progress))
    actual = jobs.approx_progress_quantiles(spark, folder).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(key, len(values)) for key, values in groups.items()],
    )
    for activity, size, *estimates in actual:
        assert math.inf not in estimates
        for probability, estimate in zip(
            (0.1, 0.25, 0.5, 0.75, 0.9), map(nan_to_inf, estimates)
        ):
            min_rank = bisect.bisect_left(groups[activity], estimate) + 1
            max_rank = bisect.bisect_right(groups[activity], estimate)
            tolerance = 0.01 * size + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * size <= max_rank + tolerance
            )


@pytest.mark.parametrize("folder", ["awkward_tables", "medium_tables"])
def test_heavy_hitters_are_within_error_bounds(spark, request, folder):
    folder = request.getfixturevalue(folder)
    video_events_sql = """
        SELECT loaded_at::DATE, student_id FROM {}
        WHERE table_name = 'bq_video_events' AND student_id IS NOT NULL"""
    rows = run_reference_query(folder, "log_rows", video_events_sql)
    exact = Counter(rows)
    daily_totals = Counter(day for day, _ in rows)
    actual = {
        row[:2]: row for row in jobs.approx_heavy_accounts(spark, folder).collect()
    }
    assert {
        key for key, count in exact.items() if count >= 0.02 * daily_totals[key[0]]
    } <= actual.keys()
    for key, row in actual.items():
        assert row.day_rows == daily_totals[row.load_date]
        assert exact[key] >= 0.01 * row.day_rows >= abs(row.rows_estimate - exact[key])


def test_heavy_hitters_are_detected_with_more_students_than_counters(spark):
    student_sql = "CASE WHEN id < 4000 THEN 'heavy' WHEN id >= 198100 THEN 'light' ELSE string(id) END"
    columns = f"{student_sql} AS student_id", "DATE '2026-08-03' AS loaded_at"
    log = spark.range(200_000).selectExpr(*columns)
    (heavy_hitter,) = counts.find_heavy_hitters(log).collect()
    assert (heavy_hitter.student_id, heavy_hitter.rows_estimate) == (
        "heavy",
        pytest.approx(4000, abs=400),
    )


def _assert_overlap(overlap_df, spine) -> None:
    audiences = defaultdict(set)
    for student, activity in spine:
        if student is not None and activity is not None:
            audiences[activity].add(student)
    eligible_activities = sorted(
        activity for activity in audiences if len(audiences[activity]) >= 5
    )
    exact_jaccard = {
        (a, b): len(audiences[a] & audiences[b]) / len(audiences[a] | audiences[b])
        for a, b in itertools.combinations(eligible_activities, 2)
    }
    actual = {row[:2]: row for row in overlap_df.collect()}
    assert (
        set()
        < {pair for pair in exact_jaccard if exact_jaccard[pair] >= 0.25}
        <= actual.keys()
    )
    for (a, b), row in actual.items():
        assert (row.students_a, row.students_b) == (
            len(audiences[a]),
            len(audiences[b]),
        )
        assert (
            0.1
            <= exact_jaccard[a, b]
            == pytest.approx(row.similarity_estimate, abs=0.05)
        )


@pytest.mark.parametrize("folder", ["awkward_tables", "medium_tables"])
def test_overlap_finds_similar_audiences(spark, request, folder):
    folder = request.getfixturevalue(folder)
    overlap_df = jobs.approx_audience_overlap(spark, folder)
    _assert_overlap(overlap_df, run_reference_query(folder, "silver_activity_spine"))


def test_overlap_handles_large_audiences_and_high_frequency_students(spark):
    audiences = {
        "wide": range(6000),
        "shifted": range(3000, 9000),
        "inner": range(1600),
    }
    audiences |= {f"own-{n}": range(10_000 + 9 * n, 10_009 + 9 * n) for n in range(80)}
    audiences |= {
        f"staff-{n}": [-1, -2, 20_000 + 2 * n, 20_001 + 2 * n] for n in range(70)
    }
    spine = [
        (str(n), activity)
        for activity, students in audiences.items()
        for n in (*students, "everywhere")
    ]
    spine_df = spark.createDataFrame(spine, "student_id string, activity_id string")
    _assert_overlap(overlap.find_similar_audiences(spine_df.orderBy(rand(1))), spine)


def test_student_in_every_activity_does_not_create_cross_school_candidates(spark):
    spine = [
        (student, f"{school}-{n}")
        for school, n in itertools.product("abcdef", range(70))
        for student in (
            "everywhere",
            f"office-{school}",
            *(f"{school}-{n}-{k}" for k in range(3)),
        )
    ]
    spine_df = spark.createDataFrame(spine, "student_id string, activity_id string")
    pairs = overlap.candidate_pairs(
        spine_df, overlap.audience_sketches(spine_df), similarity=0.25
    )
    assert pairs.where("left(activity_a, 1) <> left(activity_b, 1)").isEmpty()


@pytest.mark.parametrize("size", [8, 48, 49, 200])
def test_candidates_include_similar_pairs_sharing_only_high_frequency_students(
    spark, size
):
    shared_count = math.ceil(0.4 * size)
    spine = [
        (f"staff-{k}" if k < shared_count else f"{activity}-{k}", activity)
        for activity, k in itertools.product(map(str, range(66)), range(size))
    ]
    spine_df = spark.createDataFrame(spine, "student_id string, activity_id string")
    pairs = overlap.candidate_pairs(
        spine_df, overlap.audience_sketches(spine_df), similarity=0.25
    )
    assert pairs.count() == math.comb(66, 2)
