"""Common expressions shared across models."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    translate,
    trim,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with logical AND."""
    return functools.reduce(operator.and_, conditions)


def all_not_null(*col_names: str) -> Column:
    """Return true where none of the given columns is null."""
    return all_of(col(name).isNotNull() for name in col_names)


def flag(condition: Column) -> Column:
    """Return 1 where ``condition`` is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def normalize_student_id() -> Column:
    """Trim spaces from ``student_id`` and uppercase its ASCII letters."""
    return translate(trim("student_id"), ascii_lowercase, ascii_uppercase)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so the optimizer can't inline it into filters."""
    return explode(array(expr))


def first_match(cases: dict[str, Column], otherwise: str | None = None) -> Column:
    """Return the first key in ``cases`` whose condition is true, defaulting to ``otherwise``."""
    branches = (when(condition, label) for label, condition in cases.items())
    return coalesce(*branches, lit(otherwise))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
