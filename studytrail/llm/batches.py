"""Shared helpers for Python workers: Arrow batch splitting, word hashing and model loading."""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

Model = TypeVar("Model")

BATCH_BYTES = 2**21
_BYTES_PER_ROW = 16

_MAX_MODEL_BYTES = 2**27


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``limit`` bytes in ``column``."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + _BYTES_PER_ROW
        )
        chunk_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // limit
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in itertools.pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
    # Workers are reused across tasks and would otherwise hold this memory while idle.
    pa.default_memory_pool().release_unused()


def utf8_values(texts: pa.Array) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text without decoding it."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def int_lists_type(packed: bool) -> str:
    """Return the Spark type of a column produced by ``encode_int_lists``."""
    return "binary" if packed else "array<int>"


def encode_int_lists(int_lists: Sequence[np.ndarray], packed: bool) -> pa.Array:
    """Encode one list per row, as an int32 array or, if ``packed``, little-endian uint32 bytes."""
    if packed:
        return pa.array(
            [values.astype("<u4").tobytes() for values in int_lists], pa.binary()
        )
    return pa.array(
        [values.astype(np.int32) for values in int_lists], pa.list_(pa.int32())
    )


class WordBatch(NamedTuple):
    """Dictionary-encoded words from a batch of texts, flattened in input order."""

    vocabulary: np.ndarray
    """64-bit hash of each distinct word."""
    indices: np.ndarray
    """Index of each word in ``vocabulary``."""
    lengths: np.ndarray
    """Word count of each text."""


def split_words(texts: pa.Array) -> WordBatch:
    """Split non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.not_equal(tokens, "")
    encoded = tokens.filter(is_word).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    hashes = map(xxhash.xxh3_64_intdigest, utf8_values(encoded.dictionary))
    return WordBatch(
        np.fromiter(hashes, np.uint64, len(encoded.dictionary)),
        encoded.indices.to_numpy(),
        np.bincount(row_indices, minlength=len(texts)),
    )


def extend_hashes(prefix_hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Return the 64-bit hash of each sequence after appending one more element."""
    mixed = prefix_hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += next_values
    return mixed


def read_tokenizer(file: str) -> bytes:
    """Read a tokenizer file, resolving a relative path against ``TOKENIZER_DIR`` if it is set."""
    path = Path(os.environ.get("TOKENIZER_DIR", ""), file)
    if path.stat().st_size > _MAX_MODEL_BYTES:
        raise ValueError(f"{path} is too large to be sent to every executor")
    return path.read_bytes()


def broadcast_model(
    spark: SparkSession, load_model: Callable[[bytes], Model], model_bytes: bytes
) -> Callable[[], Model]:
    """Broadcast a serialized model and return a getter that loads it once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"content": model_bytes})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = load_model(cache["content"])
        return cache["model"]

    return get_model
