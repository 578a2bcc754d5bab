"""Per-student window functions that handle skewed accounts too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

from studytrail.functions.sql import hash_prefixed_keys, sql_transform
from studytrail.operators.joins import null_safe_join
from studytrail.operators.ranking import with_running_total
from studytrail.operators.skew import Slicing, auto_slicing


@auto_slicing
@sql_transform
def with_neighbour(
    rows: str,
    *,
    keys: Sequence[str] = ("student_id",),
    time: str,
    ties: Sequence[str] = (),
    value: str,
    alias: str,
    backwards: bool = False,
    slicing: Slicing,
) -> str:
    """Add the lead of ``value`` within each group as ``alias``, or the lag if ``backwards``.

    Rows are ordered by ``time`` and then ``ties``, nulls last; together these must uniquely
    identify a row within its group. Rows with a null time come last, in no particular order.

    For a hot key, lead and lag are first computed within each time slice. Only the first and last
    row of each slice are then compared across slices, so a task sorts at most one slice of the key
    or two rows per slice.
    """
    order_by = ", ".join(f"{column} NULLS LAST" for column in (time, *ties))
    group_keys = ", ".join(keys)
    offset_fn, reverse_fn = ("lag", "lead") if backwards else ("lead", "lag")
    if not slicing.is_needed:
        return f"""
            SELECT *, {offset_fn}({value}) OVER (PARTITION BY {group_keys} ORDER BY {order_by}) AS {alias}
            FROM {rows}"""
    slice_keys = hash_prefixed_keys(f"_slice, {group_keys}")
    cross_slice_keys = hash_prefixed_keys(
        f"{group_keys}, if(_opens OR _closes, NULL, _slice)"
    )
    return f"""
        SELECT * EXCEPT (_slice, _near, _opens, _closes),
            if(_closes, {offset_fn}({value}) OVER across_slices, _near) AS {alias}
        FROM (
            SELECT *,
                {offset_fn}({value}) OVER in_slice AS _near,
                {reverse_fn}(true) OVER in_slice IS NULL AS _opens,
                {offset_fn}(true) OVER in_slice IS NULL AS _closes
            FROM (SELECT *, {slicing.slice_sql(time)} AS _slice FROM {rows})
            WINDOW in_slice AS (PARTITION BY {slice_keys} ORDER BY {order_by})
        )
        WINDOW across_slices AS (PARTITION BY {cross_slice_keys} ORDER BY {order_by})"""


@auto_slicing
def with_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], alias: str, *, slicing: Slicing
) -> DataFrame:
    """Add a 1-based row number per student. ``order_by`` must be unique within each student."""
    if not slicing.is_needed:
        window = Window.partitionBy("student_id").orderBy(*order_by)
        return rows.withColumn(alias, row_number().over(window))
    numbered_df = with_running_total(rows, ["student_id"], order_by)
    return numbered_df.select(
        *rows.columns, col("running_total").cast("int").alias(alias)
    )


@auto_slicing
def with_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, Column],
    *,
    slicing: Slicing,
) -> DataFrame:
    """Add the group-level ``aggregates`` to each row. ``keys`` must include the student id."""
    if not slicing.is_needed:
        window = Window.partitionBy(*keys)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    agg_df = rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return null_safe_join(rows, agg_df, keys)
