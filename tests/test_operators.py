"""Tests comparing the operators with brute-force results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr

from studytrail.operators import skew
from studytrail.operators.components import connected_components
from studytrail.operators.intervals import join_intervals
from studytrail.operators.joins import null_safe_join
from studytrail.operators.linear import solve_conjugate_gradient, solve_fixed_point
from studytrail.operators.lookups import materialize_lookup
from studytrail.operators.neighbours import with_neighbour, with_row_number
from studytrail.operators.ranking import exact_summary_stats, with_running_total
from studytrail.session import settings
from tests.support import assert_rows_equal, at

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _sliced_student_ids(df) -> set:
    slice_id = expr(
        skew.infer_slicing(df).slice_sql("TIMESTAMP_NTZ '2026-08-03 00:00:00'")
    )
    return {row.student_id for row in df.where(slice_id > 0).distinct().collect()}


def test_sampling_detects_and_slices_only_hot_keys(spark):
    student_sql = "CASE WHEN id % 3 = 0 THEN 'shared' WHEN id % 100 > 1 THEN string(id % 5000) END"
    df = spark.range(600_000).selectExpr(f"{student_sql} AS student_id")
    assert _sliced_student_ids(df) == {"shared"}
    assert skew.infer_slicing(df.where("student_id <> 'shared'")) == skew.UNSLICED


def test_slicing_supports_any_number_of_hot_keys(spark):
    df = spark.range(15_000).selectExpr("string(nullif(id % 1500, 0)) AS student_id")
    with settings(spark, {skew.HOT_KEY_ROWS: 9}):
        assert len(_sliced_student_ids(df)) == 1500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_matches_events_to_containing_interval(
    spark, either_slicing, how
):
    rng = random.Random(3)
    bounds = sorted({-1e6, 6e5, *(rng.randrange(400) / 4 for _ in range(40))})
    intervals = [("s", at(start), at(end)) for start, end in zip(bounds, bounds[1:])][
        ::2
    ]
    hours = [
        *bounds,
        -5e5,
        *(rng.randrange(400) / 4 + n * 4096 for n in [0, 0, -1] * 30),
    ]
    events = [("s", at(hour)) for hour in hours] + [
        ("t", at(1)),
        ("s", None),
        (None, at(1)),
    ]
    expected = []
    for student, time in events:
        student_intervals = (
            interval[1:] for interval in intervals if time and interval[0] == student
        )
        matches = [
            (since, until)
            for since, until in student_intervals
            if since <= time < until
        ]
        expected += [
            (student, time, *interval)
            for interval in matches or [(None, None)] * (how == "left")
        ]
    joined = join_intervals(
        spark.createDataFrame(events, "student_id string, moment timestamp_ntz"),
        spark.createDataFrame(
            intervals, "student_id string, since timestamp_ntz, until timestamp_ntz"
        ),
        time="moment",
        start="since",
        end="until",
        how=how,
    )
    assert_rows_equal(joined, expected)


def test_lag_lead_and_row_number_span_slices(spark, either_slicing):
    rng = random.Random(4)
    rows = sorted((rng.choice("st"), at(rng.randrange(60) / 4), n) for n in range(90))
    expected = []
    for student in "st":
        values = [
            None,
            *(n for student_id, _, n in rows if student_id == student),
            None,
        ]
        expected += [
            (values[k], values[k - 1], values[k + 1], k)
            for k in range(1, len(values) - 1)
        ]
    df = spark.createDataFrame(rows, "student_id string, moment timestamp_ntz, n int")
    window_kwargs = {"time": "moment", "ties": ["n"], "value": "n"}
    df = with_neighbour(df, **window_kwargs, alias="before", backwards=True)
    df = with_row_number(
        with_neighbour(df, **window_kwargs, alias="after"), ["moment", "n"], "place"
    )
    assert_rows_equal(df.select("n", "before", "after", "place"), expected)


def test_null_safe_join_matches_null_keys(spark):
    df = spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "key string, n int")
    lookup = spark.createDataFrame(
        [("a", "x"), (None, "y")], "key string, found string"
    )
    expected = [("a", 1, "x"), (None, 2, "y"), ("b", 3, None)]
    assert_rows_equal(null_safe_join(df, lookup, ["key"], "left"), expected)


@pytest.mark.parametrize(
    ("allowed_bytes", "is_broadcast"), [(10_000, True), (1000, False)]
)
def test_lookup_is_broadcast_only_within_size_threshold(
    spark, capsys, allowed_bytes, is_broadcast
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        spark.range(500).join(
            materialize_lookup(spark.range(100), allowed_bytes), "id"
        ).explain()
    assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_running_totals_span_range_partitions(spark):
    df = spark.range(300).selectExpr("if(id < 200, NULL, id % 2) AS key", "id")
    with settings(spark, NO_COALESCE_CONF):
        totals = with_running_total(df, ["key"], [desc("id")])
    expected = [(None, n, 200, 200 - n) for n in range(200)]
    expected += [(n % 2, n, 50, (301 - n) // 2) for n in range(200, 300)]
    assert_rows_equal(
        totals.select("key", "id", "group_total", "running_total"), expected
    )


def test_quantiles_are_exact(spark):
    rng = random.Random(5)
    large_group = [rng.randrange(80) / 3 for _ in range(501)]
    groups = {"one": [4.0], "two": [1.0, 2.0], "many": large_group}
    probabilities = [0.0, 0.5, 0.937]
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    df = spark.createDataFrame([*rows, ("none", None)], "key string, value double")
    with settings(spark, NO_COALESCE_CONF):
        stats = exact_summary_stats(
            df, ["key"], "value", dict(zip("abc", probabilities))
        )
    expected = [
        (
            key,
            len(values),
            1,
            float(np.mean(values)),
            *np.quantile(values, probabilities).tolist(),
        )
        for key, values in groups.items()
    ]
    assert_rows_equal(stats, [*expected, ("none", 0, 1, None, None, None, None)])


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(6).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((9, leaf) for leaf in range(3, 9)), (50, 50)]
    components = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_rows_equal(
        components,
        [(node, 100) for node in chain] + [(node, 3) for node in range(3, 10)],
    )


@pytest.mark.parametrize("sweeps_per_pass", [1, 8])
def test_fixed_point_solution_is_independent_of_sweeps_per_pass(spark, sweeps_per_pass):
    rng = random.Random(7)
    matrix = np.eye(12)
    constants = np.zeros(12)
    terms = []
    for node in range(12):
        for other in [*rng.sample(range(12), 3), None, "absent"]:
            constant, weight = rng.random(), rng.random() / 20
            terms.append(
                (str(node), other if other is None else str(other), constant, weight)
            )
            constants[node] += constant
            if isinstance(other, int):
                matrix[node, other] -= weight
    schema = "node string, other string, constant double, weight double"
    terms_df = spark.createDataFrame(terms, schema)
    solution = solve_fixed_point(terms_df, sweeps_per_pass=sweeps_per_pass)
    assert_rows_equal(
        solution, zip(map(str, range(12)), np.linalg.solve(matrix, constants).tolist())
    )


def test_conjugate_gradient_solves_small_system(spark):
    matrix = np.array([[4.0, 1, 0], [1, 3, -1], [0, -1, 9]])
    targets = [1.0, -2.0, 5.0]
    entries = [(i, j, float(matrix[i, j])) for i in range(3) for j in range(3)]
    entries_df = spark.createDataFrame(entries, "row int, key int, entry double")
    equations = [(i, targets[i], float(matrix[i, i])) for i in range(3)]

    def multiply(vector):
        return entries_df.join(vector, "key").selectExpr(
            "row AS key", "entry * direction AS product"
        )

    equations_df = spark.createDataFrame(
        equations, "key int, target double, scale double"
    )
    solution = solve_conjugate_gradient(equations_df, "key", multiply)
    assert_rows_equal(solution, enumerate(np.linalg.solve(matrix, targets).tolist()))
