"""Spark session setup and tuning, and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from studytrail.functions.columns import union_by_name
from studytrail.storage.folder import HadoopDirectory

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session config key for the number of buckets in a new keyed or history table.
TABLE_BUCKETS = "spark.studytrail.tableBuckets"
_PARTITIONS_PER_BUCKET = 16

_MAX_CONCURRENT_ACTIONS = 6

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_MAX_PARTITIONS = 100_000

# Compressed logs expand about 10x when loaded into memory as rows.
_INPUT_BYTES_PER_PARTITION = 32 * 2**20

# Shuffled log data is about 3x the size of the input files.
_INPUT_BYTES_PER_SMALL_PARTITION = 8 * 2**20
_SHUFFLE_BYTES_PER_SMALL_TASK = 16 * 2**20


def start_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; resource sizing is left to ``spark-submit`` or ``config``."""
    builder = SparkSession.builder.appName("studytrail").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
            **(config or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, *input_paths: str) -> None:
    """Set shuffle partition and table bucket counts from input size, unless already configured."""
    if spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        input_bytes = sum(
            HadoopDirectory(spark, path).size(".") for path in input_paths
        )
        target_partitions = input_bytes // _INPUT_BYTES_PER_PARTITION
        cores = spark.sparkContext.defaultParallelism
        num_partitions = max(cores, min(target_partitions, _MAX_PARTITIONS))
        spark.conf.set(_SHUFFLE_PARTITIONS, num_partitions)
        if spark.conf.get(TABLE_BUCKETS, None) is None:
            spark.conf.set(
                TABLE_BUCKETS, max(cores, num_partitions // _PARTITIONS_PER_BUCKET)
            )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def limit_task_size(spark: SparkSession, *input_paths: str) -> Iterator[None]:
    """Temporarily limit partition sizes so that larger inputs produce more tasks, not larger ones.

    Spark sizes tasks by compressed bytes, so by default one task sorts or aggregates millions of
    log rows and spills to disk. Values already set on the session are not overridden.
    """
    directories = (HadoopDirectory(spark, path) for path in input_paths)
    input_bytes = sum(
        directory.size(".") for directory in directories if directory.exists(".")
    )
    target_partitions = min(
        input_bytes // _INPUT_BYTES_PER_SMALL_PARTITION, _MAX_PARTITIONS
    )
    num_partitions = max(target_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    config = {
        "spark.sql.files.maxPartitionBytes": _INPUT_BYTES_PER_PARTITION,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLE_BYTES_PER_SMALL_TASK,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
    }
    overrides = {
        key: value for key, value in config.items() if spark.conf.get(key, None) is None
    }
    with settings(spark, overrides):
        yield


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a query's shuffle files as soon as it finishes."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="studytrail-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in the shared directory that is cleaned up on application exit."""
    return f"{HadoopDirectory(spark, shared_folder(spark)).subfolder_until_exit()}/{purpose}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage; the checkpoint survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` as Parquet so later scans get column pruning and accurate size stats."""
    spark = rows.sparkSession
    return _through_parquet(spark, rows, scratch_folder(spark, "stage"))


def materialize_and_measure(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with the named aggregates computed over it."""
    materialized = materialize(rows)
    aggregates = materialized.agg(
        *(expr.alias(name) for name, expr in measures.items())
    )
    return materialized, aggregates.collect()[0].asDict()


def collect_aggregates(measures: Mapping[str, DataFrame]) -> dict[str, tuple]:
    """Collect single-row aggregates with the same schema in one query to reuse common shuffles."""
    labeled = [
        df.select(lit(name).alias("_name"), "*") for name, df in measures.items()
    ]
    return (
        {row[0]: row[1:] for row in union_by_name(labeled).collect()} if labeled else {}
    )


@contextmanager
def scoped_materializer(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function for per-batch work; its files are deleted on exit."""
    with HadoopDirectory(spark, shared_folder(spark)).temporary_subfolder() as temp_dir:
        yield lambda rows: _through_parquet(
            spark, rows, f"{temp_dir}/{uuid.uuid4().hex}"
        )


def _through_parquet(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks don't leave cores idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
