"""File pruning for incremental loads, so that each batch doesn't rescan the whole log.

Spark doesn't push ``timestamp_ntz`` predicates down to Parquet, so a range filter on ``loaded_at``
alone skips no data. A filter on the file path does.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from studytrail.functions.columns import all_not_null, union_by_name
from studytrail.functions.times import time_literal
from studytrail.incremental.marks import IncrementalBatch


class LoadIndex(NamedTuple):
    """Load time statistics collected by ``index_loads``. Affects performance only."""

    spans: Mapping[int, tuple[datetime, datetime]]
    """Minimum and maximum load time per file, keyed by file path hash."""
    sizes: Mapping[datetime, int]
    """Number of rows loaded exactly at each batch cutoff."""

    def narrow(self, log_df: DataFrame, batch: IncrementalBatch) -> DataFrame:
        """Prune files from ``log_df`` that cannot contain any rows of ``batch``."""
        included = {
            file_hash
            for file_hash, time_range in self.spans.items()
            if batch.overlaps(*time_range)
        }
        excluded = self.spans.keys() - included
        if not excluded:
            return log_df
        file_hash = _file_path_hash(log_df)
        return log_df.where(
            file_hash.isin(included)
            if len(included) < len(excluded)
            else ~file_hash.isin(excluded)
        )


NO_INDEX = LoadIndex({}, {})


def index_loads(logs: Iterable[DataFrame], cutoffs: Sequence[datetime]) -> LoadIndex:
    """Index the load times of file-backed ``logs`` for batches ending at ``cutoffs``."""
    loaded_at = col("loaded_at")
    cutoff_col = when(loaded_at.isin(*map(time_literal, cutoffs)), loaded_at)
    file_stats = (
        union_by_name(
            log_df.select(loaded_at, _file_path_hash(log_df).alias("file"))
            for log_df in logs
        )
        .where(all_not_null("loaded_at"))
        .groupBy("file", cutoff_col)
        .agg(F.min(loaded_at), F.max(loaded_at), count("*"))
    )
    time_ranges = {}
    row_counts = dict.fromkeys(cutoffs, 0)
    for file_hash, cutoff, min_ts, max_ts, row_count in file_stats.collect():
        bounds = (min_ts, max_ts, *time_ranges.get(file_hash, ()))
        time_ranges[file_hash] = min(bounds), max(bounds)
        if cutoff is not None:
            row_counts[cutoff] += row_count
    return LoadIndex(time_ranges, row_counts)


def _file_path_hash(log_df: DataFrame) -> Column:
    """Hash the file path for faster grouping. On a collision, both files are simply read together."""
    return xxhash64(log_df.metadataColumn("_metadata")["file_path"])
