"""Column expressions and DataFrame helpers shared across operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    transform,
)

from studytrail.operators.lookups import materialize_lookup
from studytrail.sources.tables import table_path

ROW_KEY = ["key_id", "key_content"]

BROADCAST_BYTES = "spark.studytrail.llm.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 16 * 2**20


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit("")).alias("text")


def row_key(content_hash: Column) -> list[Column]:
    """Return the ``ROW_KEY`` columns used to join results back to their input rows.

    The key is never null and distinguishes rows with the same id but different content.
    """
    return [
        coalesce(document_id(), lit(0)).alias("key_id"),
        content_hash.alias("key_content"),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` references it for every array element."""
    return transform(array(value), lambda x: body(x))[0]


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint only if its measured size is small enough.

    The ``BROADCAST_BYTES`` config sets the threshold. Above it, joins shuffle and split hot keys.
    """
    threshold = df.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    return materialize_lookup(df, int(threshold))
