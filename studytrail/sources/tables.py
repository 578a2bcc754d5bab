"""Read the source tables from a data folder that contains one ``NAME.parquet`` per table."""

from __future__ import annotations

import functools
from collections.abc import Callable
from datetime import datetime
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from studytrail.functions.columns import union_by_name
from studytrail.functions.times import parse_timestamp
from studytrail.session import run_concurrently, limit_task_size
from studytrail.sources.schemas import (
    LOGS,
    ROSTER,
    ROSTER_UPDATES,
    SOURCES,
    TABLE_SCHEMAS,
    TIME_COLUMN,
)


class Logs(NamedTuple):
    """The three event logs, as batch or streaming DataFrames."""

    messages: DataFrame
    video: DataFrame
    assessments: DataFrame

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> Logs:
        """Select the logs from a dict of tables keyed by source name."""
        return cls(*(tables[name] for name in LOGS))

    @classmethod
    def from_stacked(cls, df: DataFrame) -> Logs:
        """Split the output of ``stacked``; each log keeps the other logs' columns as nulls."""
        return cls(
            *(df.where(col("table_name") == name).drop("table_name") for name in LOGS)
        )

    def by_name(self) -> dict[str, DataFrame]:
        """Return the logs keyed by source name."""
        return dict(zip(LOGS, self))

    def where(self, condition: Column | str) -> Logs:
        """Filter each log by ``condition``."""
        return Logs(*(log.where(condition) for log in self))

    def with_times(self) -> Logs:
        """Add ``happened_at``, the parsed event time, to every log."""
        return Logs(
            *(
                log.withColumn("happened_at", parse_timestamp(TIME_COLUMN[name]))
                for name, log in self.by_name().items()
            )
        )

    def stacked(self) -> DataFrame:
        """Union the three logs, tagging each row with its ``table_name``."""
        return union_by_name(
            log.withColumn("table_name", lit(name))
            for name, log in self.by_name().items()
        )

    def latest_load(self) -> datetime | None:
        """Return the latest ``loaded_at`` across all logs."""
        return latest_load(self.stacked())


def latest_load(log: DataFrame) -> datetime | None:
    """Return a log's latest ``loaded_at``. Jobs use it as "now" so reruns are deterministic."""
    return log.agg(F.max("loaded_at")).first()[0]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def size_tasks_by_tables(
    *names: str,
) -> Callable[[Callable[..., DataFrame]], Callable[..., DataFrame]]:
    """Decorate a job to run its actions under ``limit_task_size``, sized for the named tables."""

    def decorator(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(job)
        def wrapper(
            spark: SparkSession, data_dir: str, *args: Any, **kwargs: Any
        ) -> DataFrame:
            with limit_task_size(
                spark, *(table_path(data_dir, name) for name in names)
            ):
                return job(spark, data_dir, *args, **kwargs)

        return wrapper

    return decorator


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several source tables, in the order given by ``names``."""
    return [read_table(spark, data_dir, name) for name in names]


def read_logs(spark: SparkSession, data_dir: str) -> Logs:
    """Read the three event logs."""
    return Logs(*read_tables(spark, data_dir, *LOGS))


def read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the roster snapshot as of the start of the logs."""
    return read_table(spark, data_dir, ROSTER)


def read_roster_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of roster updates made since the snapshot."""
    return read_table(spark, data_dir, ROSTER_UPDATES)


def read_with_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with schema merging, including any undeclared columns."""
    return spark.read.option("mergeSchema", True).parquet(table_path(data_dir, name))


def read_sources(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the roster and the logs with all their columns, keyed by source name."""
    read_source = functools.partial(read_with_all_columns, spark, data_dir)
    return dict(zip(SOURCES, run_concurrently(spark, read_source, SOURCES)))
