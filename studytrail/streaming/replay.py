"""Backfill a live table by replaying archived logs in load order."""

from __future__ import annotations

import functools
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.functions.columns import union_by_name
from studytrail.incremental import marks
from studytrail.session import run_concurrently
from studytrail.sources.tables import Logs
from studytrail.storage.folder import HadoopDirectory
from studytrail.streaming.live_table import LiveTable, stream_logs


def replay(
    live_table: LiveTable[Logs], logs: Mapping[str, DataFrame], num_batches: int = 3
) -> DataFrame:
    """Replay ``logs``, keyed by source name, in equal load-time intervals and return the result.

    The stream stops after each batch and resumes from its checkpoint for the next. Batches are
    published to the inbox atomically, and a later replay processes only newly loaded rows.
    """
    spark = live_table.spark
    table_dir = HadoopDirectory(spark, live_table.path)
    source = stream_logs(spark, f"{live_table.path}/inbox")
    load_bounds = (
        union_by_name(logs.values()).agg(F.min("loaded_at"), F.max("loaded_at")).first()
    )
    start_ts, end_ts = (bound or datetime.min for bound in load_bounds)

    def publish_batch(cutoff: datetime, name: str) -> None:
        log = logs[name]
        published_glob = f"inbox/{name}/{marks.WATERMARK_PREFIX}*"
        if batch := marks.get_next_batch(
            log, table_dir.last_name(published_glob), cutoff
        ):
            reader = spark.read.schema(log.schema)
            batch_df = batch.rows(
                log, lambda: reader.parquet(f"{table_dir.location}/{published_glob}")
            )
            table_dir.publish_folder(
                f"inbox/{name}/{batch.mark}", batch_df.write.parquet
            )

    for batch_number in range(1, num_batches + 1):
        cutoff = start_ts + (end_ts - start_ts) * batch_number / num_batches
        run_concurrently(spark, functools.partial(publish_batch, cutoff), logs)
        live_table.catch_up(source)
    return live_table.read()
