"""Null-safe joins for many-to-one lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studytrail.functions.columns import all_of


def null_safe_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left-sided join on ``keys`` using null-safe equality.

    This also handles hot keys. A regular join adjacent to an aggregation on the same columns reuses
    its partitioning, which prevents adaptive query execution (AQE) from splitting partitions. A
    null-safe join gets its own shuffles, so AQE can split skewed partitions across tasks, or
    broadcast ``lookup`` if its runtime size is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def null_safe_merge_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``null_safe_join`` as a sort-merge join to avoid a broadcast when both sides can be large.

    Spark estimates size from the compressed files, ignoring rows added by exploding them.
    """
    return null_safe_join(df, lookup.hint("merge"), keys, how)
