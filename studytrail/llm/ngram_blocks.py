"""Count n-grams across a corpus and return the counts to the blocks that contain them.

A corpus has nearly as many distinct trigrams as words, so the counts are too large to broadcast.
Instead, texts are split into blocks. Each block sends its distinct n-grams and local counts to
shards partitioned by hash; each shard aggregates them and responds to every block with the totals.
A frequent n-gram therefore costs one entry per block, and no task holds more than one block or one
shard. Words and n-grams are identified by 64-bit hashes, and integer arrays are shuffled as
compressed binary values, with many integers per row.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from studytrail.llm.batches import split_batches, extend_hashes, split_words
from studytrail.session import materialize, settings

# Corpus splits. RETAINED and DELETED both contribute to the counts. DELETED is also the held-out
# set, evaluated against the counts from RETAINED alone.
RETAINED, DELETED, UNSEEN = PARTS = range(3)

_BEGIN, _END = np.uint64(1), np.uint64(2)

_BLOCK_SCHEMA = "part int, n_tokens long, doc_ids array<long>, lengths binary, vocabulary binary, tokens binary"
_REQUEST_SCHEMA = "shard long, block long, part int, grams binary, counts binary"
_RESPONSE_SCHEMA = (
    "shard long, block long, part int, totals binary, retained binary, "
    "n_different long, n_different_retained long"
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True
}


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers by byte plane so that small values take little space."""
    byte_width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of ``pack`` into a uint64 array."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<u8").ravel()


class TokenBlock:
    """Tokens for a batch of complete texts: each text's words followed by an end token."""

    def __init__(self, row: dict) -> None:
        self.lengths = unpack(row["lengths"]).astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self._tokens = unpack(row["vocabulary"])[unpack(row["tokens"]).astype(np.intp)]

    def grams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding each text with begin tokens."""
        hashes = self._tokens
        for _ in range(order - 1):
            hashes = extend_hashes(self.shifted(hashes, _BEGIN), self._tokens)
        return hashes

    def shifted(self, values: np.ndarray, fill_value: float) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        lagged = np.roll(values, 1)
        lagged[self.starts] = fill_value
        return lagged

    def counts(self, order: int, responses: pa.Table, column: str) -> np.ndarray:
        """Look up each token's n-gram count in the shard responses for this block."""
        order_responses = responses.filter(pc.field("order") == order).sort_by("shard")
        ngram_counts = np.concatenate(
            [unpack(packed) for packed in order_responses[column].to_pylist()]
        )
        return ngram_counts.astype(np.float64)[
            np.unique(self.grams(order), return_inverse=True)[1]
        ]


def write_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Tokenize rows of ``doc_id``, ``text`` and ``part`` into materialized blocks.

    Each block holds a single part. Words are split on ASCII whitespace, and A-Z are lowercased.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in ((batch, part) for batch in batches for part in PARTS):
            part_batch = batch.filter(pc.equal(batch["part"], part))
            for rows in split_batches([part_batch], "text", block_bytes):
                words = split_words(pc.ascii_lower(rows["text"]))
                tokens = np.insert(words.indices + 1, np.cumsum(words.lengths), 0)
                yield pa.record_batch(
                    {
                        "part": pa.array([part], pa.int32()),
                        "n_tokens": [len(tokens)],
                        "doc_ids": pa.ListArray.from_arrays(
                            [0, len(rows)], rows["doc_id"]
                        ),
                        "lengths": [pack(words.lengths + 1)],
                        "vocabulary": [pack(np.insert(words.vocabulary, 0, _END))],
                        "tokens": [pack(tokens)],
                    }
                )

    blocks = texts.mapInArrow(build_blocks, _BLOCK_SCHEMA)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def count_ngrams(blocks: DataFrame, order: int, num_shards: int) -> DataFrame:
    """Count n-grams of one ``order`` and return the materialized shard responses for all blocks.

    ``totals`` holds the combined counts for ``RETAINED`` and ``DELETED``, sorted by n-gram hash.
    Held-out blocks also get ``retained``, the counts for ``RETAINED`` alone. ``n_different`` and
    ``n_different_retained`` each sum to the respective number of n-grams with a nonzero count.
    """
    lower_bounds = np.array(
        [2**64 * shard // num_shards for shard in range(num_shards)], np.uint64
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row
            for batch in split_batches(batches, "tokens")
            for row in batch.to_pylist()
        ):
            ngrams, counts = np.unique(TokenBlock(row).grams(order), return_counts=True)
            offsets = np.append(np.searchsorted(ngrams, lower_bounds), len(ngrams))
            shard_ids = np.flatnonzero(np.diff(offsets))
            spans = [slice(offsets[shard], offsets[shard + 1]) for shard in shard_ids]
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "block": np.full(len(shard_ids), row["block"], np.int64),
                    "part": np.full(len(shard_ids), row["part"], np.int32),
                    "grams": [
                        pack(np.diff(ngrams[span], prepend=np.uint64(0)))
                        for span in spans
                    ],
                    "counts": [pack(counts[span]) for span in spans],
                }
            )

    requests = blocks.drop("doc_ids").mapInArrow(build_requests, _REQUEST_SCHEMA)
    responses = requests.groupBy("shard").applyInArrow(
        _build_shard_responses, _RESPONSE_SCHEMA
    )
    with settings(blocks.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(responses.withColumn("order", lit(order)))


def _build_shard_responses(requests: pa.Table) -> pa.Table:
    requested_ngrams = [
        np.cumsum(unpack(packed)) for packed in requests["grams"].to_pylist()
    ]
    counts = np.concatenate(
        [unpack(packed) for packed in requests["counts"].to_pylist()]
    )
    offsets = np.cumsum([0, *map(len, requested_ngrams)])
    parts = requests["part"].to_numpy()
    _, ngram_indices = np.unique(np.concatenate(requested_ngrams), return_inverse=True)
    total_counts, retained_counts = (
        np.bincount(ngram_indices, counts * np.repeat(mask, np.diff(offsets)))
        for mask in (parts != UNSEEN, parts == RETAINED)
    )
    indices_by_request = [
        ngram_indices[start:end] for start, end in itertools.pairwise(offsets)
    ]
    is_first = np.arange(len(requests)) == 0
    return pa.table(
        {
            **{name: requests[name] for name in ("shard", "block", "part")},
            "totals": [pack(total_counts[indices]) for indices in indices_by_request],
            "retained": [
                pack(retained_counts[indices]) if part == DELETED else b""
                for indices, part in zip(indices_by_request, parts)
            ],
            "n_different": is_first * np.count_nonzero(total_counts),
            "n_different_retained": is_first * np.count_nonzero(retained_counts),
        }
    )
