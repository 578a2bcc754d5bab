"""Data quality checks. Each takes a source table's name and DataFrame and reports its issues."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    posexplode,
    struct,
    trim,
    when,
    xxhash64,
)

from studytrail.functions.columns import (
    all_not_null,
    union_by_name,
    normalize_student_id,
)
from studytrail.functions.sql import quote_identifier
from studytrail.functions.times import parse_timestamp, time_literal
from studytrail.quality.expectations import (
    ACCEPTED_VALUES,
    RANGE_RULES,
    REQUIRED_COLUMNS,
    UNIQUE_KEYS,
)
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY, TIME_COLUMN

Check = Callable[[str, DataFrame], DataFrame]


def count_missing_values(name: str, rows: DataFrame) -> DataFrame:
    """Count null, blank and unparseable values per required column, including zero counts."""
    time_column = TIME_COLUMN.get(name)
    if time_column:
        rows = rows.withColumn("happened_at", parse_timestamp(time_column))

    def build_counts(column: str) -> Column:
        value = col(column)
        is_unparseable = value.isNotNull() & col("happened_at").isNull()
        return struct(
            lit(column).alias("column_name"),
            count("*").alias("row_count"),
            count_if(value.isNull()).alias("null_rows"),
            count_if(trim(value) == "").alias("blank_rows"),
            count_if(is_unparseable if column == time_column else lit(False)).alias(
                "unreadable_rows"
            ),
        )

    column_counts = array(*map(build_counts, REQUIRED_COLUMNS[name]))
    return rows.agg(column_counts.alias("columns")).select(inline("columns"))


def find_duplicate_keys(name: str, rows: DataFrame) -> DataFrame:
    """Count duplicate keys per student, and how many of them have conflicting rows.

    Duplicates are compared by a 64-bit hash of their non-key columns (excluding ``loaded_at``),
    which keeps large payloads out of the shuffle.
    """
    key_columns = UNIQUE_KEYS[name]
    value_columns = [
        col(quote_identifier(c))
        for c in rows.columns
        if c not in (*key_columns, "loaded_at")
    ]
    row_hash = xxhash64(*value_columns, *(column.isNull() for column in value_columns))
    return (
        rows.where(all_not_null(*key_columns))
        .groupBy(*key_columns)
        .agg(
            count("*").alias("copies"),
            (F.min(row_hash) != F.max(row_hash)).alias("disagree"),
        )
        .where(col("copies") > 1)
        .groupBy("student_id")
        .agg(
            count("*").alias("repeated_keys"),
            F.sum(col("copies") - 1).alias("surplus_rows"),
            count_if("disagree").alias("conflicting_keys"),
        )
    )


def find_unknown_values(name: str, rows: DataFrame) -> DataFrame:
    """Return values not in ``ACCEPTED_VALUES``, with row counts and first and last load times."""
    violations = (
        struct(
            lit(column).alias("column_name"),
            when(~col(column).isin(*accepted), col(column)).alias("bad_value"),
        )
        for column, accepted in ACCEPTED_VALUES[name].items()
    )
    if "loaded_at" not in rows.columns:
        rows = rows.withColumn("loaded_at", time_literal(None))
    return (
        rows.select(inline(array(*violations)), "loaded_at")
        .where(all_not_null("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )


def find_out_of_range(name: str, rows: DataFrame) -> DataFrame:
    """Return the rows that violate the source's range rule."""
    rule = RANGE_RULES[name]
    return rows.select(
        lit(rule.name).alias("rule"),
        *STUDENT_ACTIVITY_KEY,
        "event_ts",
        col(rule.column).alias("bad_value"),
        expr(rule.broken_limit).alias("limit_value"),
    ).where(all_not_null("limit_value"))


def violation_aggregates(name: str) -> dict[str, Column]:
    """Build aggregates that count not-null, accepted-value and range violations, keyed by test."""
    accepted = ACCEPTED_VALUES.get(name, {})
    limit_exprs = [RANGE_RULES[name].broken_limit] if name in RANGE_RULES else []
    violations = {
        "not_null": [col(column).isNull() for column in REQUIRED_COLUMNS[name]],
        "accepted_values": [
            ~col(column).isin(*values) for column, values in accepted.items()
        ],
        "range": [expr(limit_expr).isNotNull() for limit_expr in limit_exprs],
    }
    return {
        test: sum(map(count_if, conditions))
        for test, conditions in violations.items()
        if conditions
    }


def find_orphan_students(
    rows: DataFrame, roster: DataFrame, *group_columns: str
) -> DataFrame:
    """Return the students in ``rows`` who are missing from the roster, with their row counts."""
    return (
        rows.where(all_not_null("student_id"))
        .groupBy(*group_columns, "student_id")
        .agg(count("*").alias("row_count"))
        .join(roster.select("student_id").distinct(), "student_id", "left_anti")
        .select(*group_columns, "student_id", "row_count")
    )


def with_roster_matches(orphans: DataFrame, roster: DataFrame) -> DataFrame:
    """Flag orphan IDs that match the roster after normalizing padding and ASCII case.

    Each ``near_match`` also gets the matching ``roster_id``, unless the match is ambiguous.
    """
    normalized_id = normalize_student_id().alias("tidy_id")
    min_id = F.min("student_id")
    max_id = F.max("student_id")
    roster_lookup = roster.groupBy(normalized_id).agg(
        lit(True).alias("near_match"), when(min_id == max_id, min_id).alias("roster_id")
    )
    matched = orphans.select("*", normalized_id).join(roster_lookup, "tidy_id", "left")
    return matched.drop("tidy_id").fillna(False, "near_match")


def profile_columns(_name: str, rows: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for every column."""
    columns_by_type = defaultdict(list)
    for column, dtype in rows.dtypes:
        columns_by_type[dtype].append(column)
    return union_by_name(
        _profile_same_type_columns(rows, columns)
        for columns in columns_by_type.values()
    )


def _profile_same_type_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile columns of the same type by unpivoting them into a single value column.

    Multiple distinct counts in one aggregation would replicate each row at full width per column.
    """
    values = posexplode(array(*map(quote_identifier, columns))).alias("place", "value")
    value_counts = rows.select(values).groupBy("place", "value").count()

    def build_profile(position: int, column: str) -> Column:
        def sum_if(amount: str, condition: str) -> Column:
            return expr(
                f"ifnull(sum(if(place = {position} AND {condition}, {amount}, 0)), 0)"
            )

        return struct(
            lit(column).alias("column_name"),
            sum_if("count", "true").alias("row_count"),
            sum_if("count", "value IS NULL").alias("null_count"),
            sum_if("1", "value IS NOT NULL").alias("distinct_count"),
        )

    profiles = array(*starmap(build_profile, enumerate(columns)))
    return value_counts.agg(profiles.alias("columns")).select(inline("columns"))


def run_check_on_tables(check: Check, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run a check on each table and union the results, with ``table_name`` as the first column."""
    return union_by_name(
        check(name, rows).select(lit(name).alias("table_name"), "*")
        for name, rows in tables.items()
    )
