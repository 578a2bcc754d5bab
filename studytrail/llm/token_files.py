"""Read and write token ids as flat binary files that a training loop can memory-map.

A dataset is a directory of shards ordered by ``doc_id``. Each shard consists of

- ``NAME.tokens``: the documents' token ids as little-endian uint16 if the vocabulary fits, and
  uint32 otherwise,
- ``NAME.offsets``: each document's start offset in that file, then the final end offset, measured
  in tokens and stored as little-endian uint64, and
- ``NAME.documents``: the ``doc_id`` of each document, as an Arrow stream.

The Parquet table ``manifest`` lists the shards. Its ``token_base`` and ``document_base`` are prefix
sums that convert shard-local offsets to global offsets. Each task attempt uses a unique file name
and the manifest is written last, so partial output from a lost executor is never read.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from studytrail.llm.batches import (
    split_batches,
    encode_int_lists,
    int_lists_type,
    broadcast_model,
    read_tokenizer,
)
from studytrail.llm.frames import document_id, sanitized_text
from studytrail.llm.text_encoder import TextEncoder
from studytrail.session import materialize
from studytrail.storage.folder import HadoopDirectory

_OFFSET_TYPE = "<u8"
_SHARD_SCHEMA = "shard int, name string, dtype string, n_documents long, n_tokens long"


def write_token_files(
    docs: DataFrame,
    dataset_dir: str,
    tokenizer_file: str,
    eos_id: int,
    shards: int | None = None,
) -> None:
    """Encode the documents, append ``eos_id`` to each, and write them to a new dataset.

    Null or empty text is stored as ``eos_id`` alone. Rows with duplicate ids are all kept, ordered
    by text hash, and null ids sort last. ``shards`` defaults to Spark's shuffle partition count.
    Raises ``FileExistsError`` if ``dataset_dir`` already contains a dataset.
    """
    spark = docs.sparkSession
    target = HadoopDirectory(spark, dataset_dir)
    if target.names("manifest"):
        raise FileExistsError(f"{target.location} already holds token files")
    target.create()
    location = target.location
    tokenizer_bytes = read_tokenizer(tokenizer_file)
    dtype = (
        "<u2"
        if max(TextEncoder(tokenizer_bytes).largest_id(), eos_id) < 2**16
        else "<u4"
    )
    get_encoder = broadcast_model(spark, TextEncoder, tokenizer_bytes)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = split_batches(batches, "text")
        if (first_chunk := next(chunks, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        name = f"shard-{shard_id:06d}-{uuid.uuid4().hex[:12]}"
        n_documents, n_tokens = _write_shard(
            itertools.chain([first_chunk], chunks),
            f"{location}/{name}",
            get_encoder(),
            eos_id,
            dtype,
        )
        yield pa.record_batch(
            {
                "shard": pa.array([shard_id], pa.int32()),
                "name": [name],
                "dtype": [dtype],
                "n_documents": [n_documents],
                "n_tokens": [n_tokens],
            }
        )

    rows = docs.select(document_id(), sanitized_text()).withColumn(
        "tie", xxhash64("text")
    )
    sort_keys = [asc_nulls_last("doc_id"), col("tie")]
    partitioned = (
        rows.repartitionByRange(shards, *sort_keys)
        if shards
        else rows.repartitionByRange(*sort_keys)
    )
    shard_stats = materialize(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, _SHARD_SCHEMA
        )
    )
    cumulative_window = Window.orderBy("shard")
    shard_stats.withColumns(
        {
            "document_base": F.sum("n_documents").over(cumulative_window)
            - col("n_documents"),
            "token_base": F.sum("n_tokens").over(cumulative_window) - col("n_tokens"),
        }
    ).write.parquet(f"{location}/manifest")


def read_manifest(spark: SparkSession, dataset_dir: str) -> DataFrame:
    """Read the dataset manifest, which has one row per shard."""
    schema = f"{_SHARD_SCHEMA}, document_base long, token_base long"
    return spark.read.schema(schema).parquet(f"{dataset_dir}/manifest")


def read_token_files(
    spark: SparkSession, dataset_dir: str, packed: bool = False
) -> DataFrame:
    """Read a dataset as ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array or, if ``packed``, a binary string of little-endian uint32 values.
    """
    location = HadoopDirectory(spark, dataset_dir).location

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                path_prefix = f"{location}/{shard['name']}"
                yield from _read_shard(
                    path_prefix, shard["dtype"], shard["token_base"], packed
                )

    manifest = read_manifest(spark, location)
    partitioned_manifest = manifest.repartitionByRange(
        max(1, manifest.count()), "shard"
    )
    schema = f"doc_id long, start long, n_tokens long, ids {int_lists_type(packed)}"
    return partitioned_manifest.mapInArrow(read_partition, schema)


def _write_shard(
    batches: Iterable[pa.RecordBatch],
    path_prefix: str,
    encoder: TextEncoder,
    eos_id: int,
    dtype: str,
) -> tuple[int, int]:
    """Write a shard's three files batch by batch and return its document and token counts."""
    fs, path = _resolve_filesystem(path_prefix)
    eos = np.array([eos_id], np.uint32)
    n_documents = n_tokens = 0
    with (
        fs.open_output_stream(f"{path}.tokens") as tokens,
        fs.open_output_stream(f"{path}.offsets") as offsets,
        fs.open_output_stream(f"{path}.documents") as sink,
        pa.ipc.new_stream(sink, pa.schema({"doc_id": pa.int64()})) as documents,
    ):
        offsets.write(np.zeros(1, _OFFSET_TYPE))
        for batch in batches:
            encoded = encoder.encode(batch["text"])
            ends = n_tokens + np.cumsum([len(ids) + 1 for ids in encoded])
            flat_ids = np.concatenate([part for ids in encoded for part in (ids, eos)])
            tokens.write(flat_ids.astype(dtype))
            offsets.write(ends.astype(_OFFSET_TYPE))
            documents.write_batch(pa.record_batch({"doc_id": batch["doc_id"]}))
            n_documents, n_tokens = n_documents + len(batch), int(ends[-1])
    return n_documents, n_tokens


def _read_shard(
    path_prefix: str, dtype: str, token_base: int, packed: bool
) -> Iterator[pa.RecordBatch]:
    with (
        _open_mapped(f"{path_prefix}.tokens") as tokens,
        _open_mapped(f"{path_prefix}.offsets") as offsets,
        _open_mapped(f"{path_prefix}.documents") as documents,
    ):
        doc_index = 0
        for batch in pa.ipc.open_stream(documents):
            bounds = _read_array_range(
                offsets, _OFFSET_TYPE, doc_index, doc_index + len(batch) + 1
            ).astype(np.int64)
            ids = _read_array_range(tokens, dtype, bounds[0], bounds[-1])
            doc_index += len(batch)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "start": token_base + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": encode_int_lists(
                        np.split(ids, bounds[1:-1] - bounds[0]), packed
                    ),
                }
            )


def _read_array_range(
    file: pa.NativeFile, dtype: str, start: int, end: int
) -> np.ndarray:
    """Read elements ``[start, end)`` from a flat binary file; zero-copy if it is memory-mapped."""
    itemsize = np.dtype(dtype).itemsize
    file.seek(start * itemsize)
    return np.frombuffer(file.read_buffer((end - start) * itemsize), dtype)


def _open_mapped(location: str) -> pa.NativeFile:
    """Memory-map a local file. Object stores don't support this, so they use range reads."""
    fs, path = _resolve_filesystem(location)
    is_local = isinstance(fs, LocalFileSystem)
    return pa.memory_map(path) if is_local else fs.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe=":/@")
    )
