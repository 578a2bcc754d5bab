"""Iterative solvers for large sparse linear systems stored in DataFrames.

Each pass is materialized to shared storage, so executor loss requires recomputing at most one pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from studytrail.functions.columns import union_by_name
from studytrail.operators.joins import null_safe_join
from studytrail.session import materialize, materialize_and_measure

_MAX_PASSES = 1000


def solve_fixed_point(
    terms: DataFrame, tolerance: float = 1e-10, sweeps_per_pass: int = 8
) -> DataFrame:
    """Solve ``value(node) = sum of (constant + weight * value(other))`` over each node's ``terms``.

    Each node's absolute weights must sum to less than 1. A term contributes only its constant if
    ``other`` is null or has no terms of its own.

    Each sweep is a Jacobi iteration that joins the terms to the current values and sums by node.
    Passes of ``sweeps_per_pass`` sweeps repeat until no value changes by more than ``tolerance``.
    """
    terms = materialize(terms)
    values = terms.select("node", lit(0.0).alias("value")).limit(0)
    contribution = col("constant") + col("weight") * coalesce("value", lit(0.0))
    for _ in range(_MAX_PASSES):
        previous_values = values.toDF("node", "before")
        for _ in range(sweeps_per_pass):
            joined = null_safe_join(
                terms, values.toDF("other", "value"), ["other"], "left"
            )
            values = joined.groupBy("node").agg(F.sum(contribution).alias("value"))
        delta = F.abs(col("value") - coalesce("before", lit(0.0)))
        values, metrics = materialize_and_measure(
            values.join(previous_values, "node", "left"), move=F.max(delta)
        )
        values = values.drop("before")
        if (metrics["move"] or 0.0) <= tolerance:
            return values
    raise ArithmeticError(f"the values did not settle in {_MAX_PASSES} passes")


def solve_conjugate_gradient(
    equations: DataFrame,
    key: str,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-8,
) -> DataFrame:
    """Solve a symmetric positive definite system by matrix-free preconditioned conjugate gradient.

    Args:
        equations: One row per unknown, with its ``key``, the right-hand side ``target``, and a
            preconditioner ``scale`` that approximates the matrix diagonal.
        key: The column that identifies each unknown.
        matvec: Takes ``key`` and ``direction`` columns and returns ``key`` and ``product`` rows
            that give the matrix-vector product when summed by key.
        tolerance: Convergence threshold for the maximum absolute scaled residual.

    Returns:
        A DataFrame of ``key`` and ``value``. Vectors stay distributed; each iteration collects
        only five scalars to the driver.
    """
    residual, direction, product, scale = map(
        col, ("residual", "direction", "product", "scale")
    )
    state = equations.select(
        key,
        "scale",
        lit(0.0).alias("value"),
        col("target").alias("residual"),
        (col("target") / scale).alias("direction"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in (*state.columns[1:], "product")]
    for _ in range(_MAX_PASSES):
        state, metrics = materialize_and_measure(
            union_by_name([state, matvec(state.select(key, direction))])
            .groupBy(key)
            .agg(*sum_exprs),
            error=F.max(F.abs(residual / scale)),
            norm=F.sum(residual * residual / scale),
            curvature=F.sum(direction * product),
            overlap=F.sum(residual * product / scale),
            growth=F.sum(product * product / scale),
        )
        step_size = (
            metrics["norm"] / metrics["curvature"] if metrics["curvature"] else 0.0
        )
        state = state.withColumn("value", col("value") + step_size * direction)
        if (metrics["error"] or 0.0) <= tolerance:
            return state.select(key, "value")
        next_norm = (
            metrics["norm"]
            - 2 * step_size * metrics["overlap"]
            + step_size**2 * metrics["growth"]
        )
        next_residual = residual - step_size * product
        next_direction = (
            next_residual / scale + max(next_norm, 0.0) / metrics["norm"] * direction
        )
        state = state.withColumns(
            {"residual": next_residual, "direction": next_direction}
        ).drop("product")
    raise ArithmeticError(f"the equations were not solved in {_MAX_PASSES} passes")
