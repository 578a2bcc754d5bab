"""Watermark tracking for incremental log ingestion.

A batch's watermark encodes its latest load timestamp and the row count at that timestamp. It is
committed together with the rows, so the latest watermark is always the resume point. All rows of a
load share one timestamp; if that load was still in progress, the next batch sees a higher row count
and picks up the late-arriving rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from studytrail.functions.columns import union_by_name
from studytrail.functions.times import time_literal

WATERMARK_PREFIX = "loaded-until-"


class IncrementalBatch(NamedTuple):
    """The next range of log rows to ingest."""

    mark: str
    """The batch's watermark. Watermarks sort chronologically and are valid directory names."""
    is_new: Column
    """Predicate matching rows loaded after the previous batch."""
    unfinished_load: datetime | None
    """The previous batch's last load timestamp, if that load has since gained rows."""
    after: datetime | None
    """The previous batch's last load timestamp, or None for the first batch."""
    until: datetime
    """The inclusive upper bound on load timestamps."""

    @property
    def may_be_new(self) -> Column:
        """Predicate matching all rows of the unfinished load, including those already ingested."""
        return col("loaded_at") == time_literal(self.unfinished_load)

    def overlaps(self, start: datetime, end: datetime) -> bool:
        """Return whether rows loaded between ``start`` and ``end`` can belong to this batch."""
        is_ingested = (
            self.after is not None and end <= self.after and end != self.unfinished_load
        )
        return start <= self.until and not is_ingested

    def rows(
        self, log_df: DataFrame, read_ingested: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return exactly the rows not yet ingested, preserving duplicates in the log."""
        new_df = log_df.where(self.is_new)
        if self.unfinished_load is None:
            return new_df
        ingested_df = union_by_name([log_df.limit(0), read_ingested()]).where(
            self.may_be_new
        )
        late_df = log_df.where(self.may_be_new).exceptAll(
            ingested_df.select(log_df.columns)
        )
        return new_df.union(late_df)


def get_next_batch(
    log_df: DataFrame,
    last_watermark: str | None,
    until: datetime,
    row_counts: Mapping[datetime, int] | None = None,
) -> IncrementalBatch | None:
    """Return the batch from ``last_watermark`` through ``until``, or None if already ingested.

    Scans the log for the row counts at both load timestamps unless ``row_counts`` provides them.
    """
    loaded_at, watermark_ts, watermark_count = col("loaded_at"), None, 0
    if last_watermark is not None:
        timestamp_str, _, count_str = last_watermark.removeprefix(
            WATERMARK_PREFIX
        ).rpartition("-")
        watermark_ts, watermark_count = datetime.fromisoformat(timestamp_str), int(
            count_str
        )
        if watermark_ts > until:
            return None
    known_counts = {None: 0, **(row_counts or {})}
    if watermark_ts in known_counts and until in known_counts:
        start_count = known_counts[watermark_ts]
        end_count = known_counts[until]
    else:
        bound_filters = [
            loaded_at == time_literal(bound) for bound in (watermark_ts, until)
        ]
        start_count, end_count = (
            log_df.where(bound_filters[0] | bound_filters[1])
            .agg(*map(count_if, bound_filters))
            .first()
        )
    if watermark_ts == until and start_count <= watermark_count:
        return None
    is_new = loaded_at <= time_literal(until)
    return IncrementalBatch(
        f"{WATERMARK_PREFIX}{until.isoformat(timespec='microseconds').replace(':', '')}-{end_count:015d}",
        is_new & (loaded_at > time_literal(watermark_ts)) if watermark_ts else is_new,
        watermark_ts if start_count > watermark_count else None,
        watermark_ts,
        until,
    )
