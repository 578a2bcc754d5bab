"""Small test corpora. All text is synthetic and includes deliberate edge cases."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key_id key_content digest score kept part ids values gaps path term position section tie "
    "host language class_id removed_lines redacted"
).split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c\n",
    "one",
    "  Two  spaces,\ttabs\r\nand\n\nbreaks ",
    "ÉCOLE École ΣΟΦΟΣ İstanbul Straße ǅ ﬁn ｆｕｌｌ ㌔ é ́",
    "no break em line\x85next\x1cfile\x00nul﻿�",
    "日本語のテキスト 🙂👩‍👩‍👧 \U0010fffd",
    "▁literal ▁ marks▁▁here ▁",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk> <0x41> it's 12,345",
    "x" * 5000,
)


def random_text(seed: int, n_words: int, per_line: int = 12) -> str:
    """Generate text of random words. Different seeds share almost no words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("abdeiklmnorstu", k=rng.randint(4, 9)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + per_line]) for i in range(0, n_words, per_line)
    )


def edge_case_rows() -> list[tuple]:
    """Return (id, text) rows: edge-case texts, a very long text, a null id, a duplicate row and a duplicate id."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (-5, random_text(0, 60_000)),
        (2**40, random_text(1, 40)),
    ]
    return [
        *rows,
        (None, random_text(2, 30)),
        (2**40, random_text(1, 40)),
        (2**40, random_text(3, 25)),
    ]


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table of documents from (id, text) rows with optional language and source."""
    padded_rows = ((*row, *("en", "web")[len(row) - 2 :]) for row in rows)
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, len(row[1] or ""))))
        for row in padded_rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def with_conflicting_columns(spark: SparkSession, table: pa.Table) -> DataFrame:
    """Convert a table to a DataFrame, adding columns that collide with operators' internal names."""
    for name in CONFLICTING_COLUMN_NAMES:
        table = table.append_column(name, pa.repeat("extra", len(table)))
    return spark.createDataFrame(table)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Return ``document_table`` as a DataFrame with the conflicting columns added."""
    return with_conflicting_columns(spark, document_table(rows))


def benchmark_table(items: Iterable[tuple]) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(BENCHMARK_SCHEMA.names, item)) for item in items], BENCHMARK_SCHEMA
    )


def write_corpus(
    data_dir: Path, rows: Iterable[tuple], items: Iterable[tuple] = ()
) -> str:
    """Write the ``documents`` and ``benchmark`` tables as Parquet and return the directory."""
    pq.write_table(document_table(rows), data_dir / "documents.parquet")
    pq.write_table(benchmark_table(items), data_dir / "benchmark.parquet")
    return str(data_dir)


def read_documents(data_dir: str) -> list[tuple]:
    """Read the documents in a data directory as (id, text) tuples."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
