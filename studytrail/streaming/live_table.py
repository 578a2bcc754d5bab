"""Base classes and log sources for the streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import Generic, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from studytrail.session import settings, scoped_materializer
from studytrail.sources.schemas import LOGS, TABLE_SCHEMAS
from studytrail.sources.tables import Logs
from studytrail.storage.table import Result, VersionedTable

Source = TypeVar("Source")

# By default, Spark ignores new files that are over a week older than the latest file it has seen.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def stream_logs(
    spark: SparkSession, inbox_path: str, files_per_batch: int | None = None
) -> Logs:
    """Read each log as a stream of Parquet files from ``inbox_path/LOG/DELIVERY/``."""
    options = NO_FILE_AGE_LIMIT | (
        {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    )

    def read_stream(log_name: str) -> DataFrame:
        return spark.readStream.load(
            f"{inbox_path}/{log_name}/*", "parquet", TABLE_SCHEMAS[log_name], **options
        )

    return Logs(*map(read_stream, LOGS))


class LiveTable(ABC, Generic[Source]):
    """A table maintained by a streaming query and stored with its checkpoint under ``path``.

    Writes are labelled with the batch ID to make them idempotent. When Spark replays a batch after
    a restart, only the writes that did not complete are applied.
    """

    output_mode = "append"
    result: Result

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def start(self, source: Source, every: str | None = None) -> StreamingQuery:
        """Start or resume the query with trigger interval ``every``, or ``availableNow`` if unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        # The query captures the session config at startup.
        with settings(self.spark, self._settings()):
            return (
                self.prepare(source)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(
                    lambda batch, batch_id: self.write_batch(batch, f"batch-{batch_id}")
                )
                .option("checkpointLocation", f"{self.path}/progress")
                .trigger(**trigger)
                .start()
            )

    def _settings(self) -> dict[str, object]:
        """Return the query's Spark config, with session values overriding the defaults.

        State never expires, so it is kept in RocksDB rather than on the heap. File listing uses
        one task per core instead of one per directory.
        """
        cores = self.spark.sparkContext.defaultParallelism
        defaults = {
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
            "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": cores,
        }
        return {
            key: self.spark.conf.get(key, None) or value
            for key, value in defaults.items()
        }

    def catch_up(self, source: Source) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(source).awaitTermination()

    @abstractmethod
    def prepare(self, source: Source) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the stored result."""

    def read(self) -> DataFrame:
        """Return the result of all batches processed so far."""
        return self.result.read()

    def results(self, name: str) -> dict[str, Result]:
        """Return the queryable results by name, with the main result under ``name``."""
        return {name: self.result}


class LiveAggregate(LiveTable[Logs]):
    """A stateful streaming aggregation whose changed rows are upserted by ``key``."""

    output_mode = "update"
    key: Sequence[str]
    bucket_by = "student_id"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._table = VersionedTable(spark, f"{path}/result", self.key, self.bucket_by)
        self.result = Result(self._table)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        if self._table.has(label):
            # A replayed batch must still be evaluated for the state store to advance.
            batch.write.format("noop").mode("append").save()
        else:
            self._table.upsert(self.changed_rows(batch), label)

    def changed_rows(self, batch: DataFrame) -> DataFrame:
        """Return the rows to upsert for the aggregation groups updated in this batch."""
        return batch


class LiveMerge(LiveTable[Logs]):
    """A live table updated by batch merges, because late data can invalidate earlier results.

    Keyed state would hold a hot key's entire history in one task, whereas tables distribute it.
    """

    def prepare(self, source: Logs) -> DataFrame:
        return source.stacked().drop("payload")

    def write_batch(self, batch: DataFrame, label: str) -> None:
        with scoped_materializer(self.spark) as materialize:
            self.merge(Logs.from_stacked(materialize(batch)), label)

    @abstractmethod
    def merge(self, batch: Logs, label: str) -> None:
        """Merge a batch of new log rows into the stored result."""
