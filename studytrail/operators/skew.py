"""Data skew handling: detect hot keys and spread their rows across tasks.

Most processing is per student. Without skew, a single shuffle by ``student_id`` serves every
downstream window and aggregation. However, an account shared by classroom screens can produce a
third of a log. If sampling detects such hot keys, rows are partitioned by student and time slice
instead. The slice is constant for all other students, so one plan and one scan cover both cases.
Slicing only affects performance, never results.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, grouping_id, lit, xxhash64

from studytrail.functions.columns import union_by_name
from studytrail.functions.sql import sql_transform
from studytrail.functions.times import time_bucket_sql
from studytrail.sources.tables import Logs

# Spark config keys: the row count above which an account is a hot key, and its time slice width.
HOT_KEY_ROWS = "spark.studytrail.busyAccountRows"
SLICE_MINUTES = "spark.studytrail.sliceMinutes"

_MIN_LANES = 4096
_SAMPLE_ROWS_PER_HOT_KEY = 200

# Hot keys are identified by a 20-bit hash, which bounds the size of the list and keeps student ids
# out of it. Collisions are harmless: a regular account with the same hash is just sliced too.
_KEY_HASH_SQL = "int(pmod(xxhash64(student_id), 1048576))"


@dataclass(frozen=True)
class Slicing:
    """Configuration for splitting hot keys into time slices.

    Attributes:
        busy_marks: Hashes of the hot keys, i.e. accounts too large for a single task.
        slice_minutes: Width of a hot key's time slices.
        lanes: Number of salt buckets that a hot key's rows are spread over in a join.
        has_piles: Whether an account may have more events at a single timestamp than an average
            shuffle partition holds.
    """

    busy_marks: tuple[int, ...] = ()
    slice_minutes: int = 15
    lanes: int = _MIN_LANES
    has_piles: bool = True

    @property
    def is_needed(self) -> bool:
        """Whether there are any hot keys."""
        return bool(self.busy_marks)

    def slice_sql(self, time_col: str) -> str:
        """Return SQL for a row's slice id. Hot-key rows with a null time get a negative salt."""
        salt_sql = f"-1 - pmod(hash(*), {self.lanes})"
        bucket_sql = (
            f"coalesce({time_bucket_sql(time_col, self.slice_minutes)}, {salt_sql})"
        )
        return f"if({_KEY_HASH_SQL} IN ({', '.join(map(str, self.busy_marks))}), {bucket_sql}, 0)"


UNSLICED = Slicing()


def infer_slicing(*dfs: DataFrame) -> Slicing:
    """Detect hot keys in ``dfs`` with one sampled scan of their student ids and event times."""
    conf = dfs[0].sparkSession.conf
    threshold = int(conf.get(HOT_KEY_ROWS, "100000"))
    fraction = _SAMPLE_ROWS_PER_HOT_KEY / max(threshold, _SAMPLE_ROWS_PER_HOT_KEY)
    is_hot_key = f"grain = 1 AND sampled > {threshold * fraction}"
    hashes, max_burst, total = (
        union_by_name(_select_event_times(df).sample(fraction, seed=0) for df in dfs)
        .rollup("student_id", "moment")
        .agg(count("*").alias("sampled"), grouping_id().alias("grain"))
        .selectExpr(
            f"sort_array(collect_set(if({is_hot_key}, {_KEY_HASH_SQL}, NULL)))",
            "max(if(moment IS NULL, 0, sampled))",
            "max(sampled)",
        )
        .first()
    )
    if not hashes:
        return UNSLICED
    minutes = int(conf.get(SLICE_MINUTES, str(UNSLICED.slice_minutes)))
    partitions = int(conf.get("spark.sql.shuffle.partitions"))
    return Slicing(
        tuple(hashes),
        minutes,
        max(_MIN_LANES, partitions),
        max_burst * partitions > total,
    )


def _select_event_times(df: DataFrame) -> DataFrame:
    ts_hash = (
        xxhash64("event_ts") if "event_ts" in df.columns else lit(None).cast("bigint")
    )
    return df.select("student_id", ts_hash.alias("moment"))


def auto_slicing(func: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a per-student transform to supply its ``slicing`` argument.

    If the caller omits it, it is inferred from the positional DataFrame and ``Logs`` arguments.
    """

    @functools.wraps(func)
    def wrapper(*args: Any, slicing: Slicing | None = None, **kwargs: Any) -> DataFrame:
        dfs = (df for arg in args for df in _extract_dataframes(arg))
        return func(*args, slicing=slicing or infer_slicing(*dfs), **kwargs)

    return wrapper


def _extract_dataframes(arg: Any) -> tuple[DataFrame, ...]:
    if isinstance(arg, Logs):
        return arg
    return (arg,) if isinstance(arg, DataFrame) else ()


@sql_transform
def repartition_by_student(rows: str, slicing: Slicing) -> str:
    """Repartition by student once, before steps with finer keys. No-op if there are hot keys."""
    return f"SELECT {'' if slicing.is_needed else '/*+ REPARTITION(student_id) */'} * FROM {rows}"


def collapse_duplicates(rows: DataFrame, slicing: Slicing) -> DataFrame:
    """Add a ``copies`` column with the number of input rows that each output row represents.

    Time slicing cannot separate exact duplicates, so they are pre-aggregated when a hot key has
    many events at one timestamp. This requires a full shuffle, which isn't worthwhile for a few
    duplicates.
    """
    if slicing.is_needed and slicing.has_piles:
        return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    return rows.withColumn("copies", lit(1).cast("bigint"))
