"""Distributed ranks and exact quantiles for groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    lit,
    spark_partition_id,
    try_divide,
    when,
)

from studytrail.operators.joins import null_safe_join
from studytrail.session import checkpoint


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    weight: Column | None = None,
) -> DataFrame:
    """Add the ``running_total`` of ``weight`` in ``order`` and the ``group_total`` for each group.

    Without a weight, these are the 1-based row number and the group size. ``order`` must be unique
    within each group. Rows are range-partitioned into roughly equal sizes regardless of skew; each
    partition is summed independently and then offset by the totals of the preceding partitions.
    The partitioned data is checkpointed so that both consumers, and any retry, see the same
    partition boundaries.
    """
    ranged_df = checkpoint(
        df.repartitionByRange(*keys, *order).withColumns(
            {
                "_range": spark_partition_id(),
                "_weight": lit(1) if weight is None else weight,
            }
        )
    )
    range_keys = ["_range", *keys]
    by_group = Window.partitionBy(*keys)
    offsets_df = (
        ranged_df.groupBy(range_keys)
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *range_keys,
            (F.sum("_weight").over(by_group.orderBy("_range")) - col("_weight")).alias(
                "_shift"
            ),
            F.sum("_weight").over(by_group).alias("group_total"),
        )
    )
    by_range = (
        Window.partitionBy(range_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        null_safe_join(
            ranged_df.withColumn("_within", F.sum("_weight").over(by_range)),
            offsets_df,
            range_keys,
        )
        .withColumn("running_total", col("_shift") + col("_within"))
        .drop("_range", "_weight", "_shift", "_within")
    )


def exact_summary_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count``, ``null_count``, ``mean`` and the exact ``quantiles`` for each group.

    Quantile q of n values is at position q * (n - 1), with linear interpolation. Spark's built-in
    ``percentile`` holds all distinct values of a group in one task's memory; this function ranks
    the distinct values across tasks and selects the two on either side of each position.
    """
    value = col(value_col)
    frequency = col("_copies")
    non_null_count = when(value.isNotNull(), frequency).otherwise(0)
    counts_df = df.groupBy(*keys, value_col).agg(count("*").alias("_copies"))
    ranked_df = with_running_total(counts_df, keys, [value_col], non_null_count)

    def value_at(position: Column) -> Column:
        return F.min(when(col("running_total") > position, value))

    def interpolate_quantile(q: float) -> Column:
        position = (col("group_total") - 1) * q
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return ranked_df.groupBy(*keys).agg(
        F.sum(non_null_count).alias("value_count"),
        F.sum(frequency - non_null_count).alias("null_count"),
        try_divide(F.sum(value * frequency), F.sum(non_null_count)).alias("mean"),
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items()),
    )
