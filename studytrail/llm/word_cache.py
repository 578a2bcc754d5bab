"""Cache word encodings to avoid re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from studytrail.llm.batches import utf8_values

_SLOTS_PER_WORD = 4
_BYTES_PER_WORD = 32


def to_byte_strings(values: np.ndarray, row_counts: np.ndarray) -> pa.Array:
    """Split an array's buffer into binary strings; string ``i`` holds ``row_counts[i]`` rows."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    return _build_binary_array(
        np.concatenate([[0], np.cumsum(row_counts) * row_bytes]).astype(np.int32),
        values,
    )


def _build_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


class WordCache:
    """Caches ``encode_fn`` results for up to ``capacity`` words, evicting all entries when full.

    A corpus has millions of distinct words, too many for a dictionary of Python objects on every
    worker. Entries are stored in flat arrays instead: half of a word's 128-bit hash selects the
    slot, and the other half is a tag that verifies the match.
    """

    def __init__(
        self, encode_fn: Callable[[list[str]], pa.Array], capacity: int = 2**21
    ) -> None:
        self._encode = encode_fn
        self._slots = np.zeros(capacity * _SLOTS_PER_WORD, np.int32)
        self._tags = np.zeros(capacity, np.uint64)
        self._offsets = np.zeros(capacity + 1, np.int32)
        self._data = np.zeros(capacity * _BYTES_PER_WORD, np.uint8)
        # Entry 0 is reserved as the sentinel for empty slots.
        self._size = 1

    def encode(self, word_lists: pa.ListArray) -> list[bytes]:
        """Return the concatenated word encodings for each list."""
        dict_array = word_lists.flatten().dictionary_encode()
        encodings = self._look_up(dict_array.dictionary).take(dict_array.indices)
        offsets = pc.subtract(word_lists.offsets, word_lists.offsets[0])
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, encodings), b""
        ).to_pylist()

    def _look_up(self, words: pa.Array) -> pa.Array:
        digests = b"".join(map(xxhash.xxh3_128_digest, utf8_values(words)))
        slots, tags = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        slots = (slots % np.uint64(len(self._slots))).astype(np.intp)
        entries = self._slots[slots]
        is_miss = self._tags[entries] != tags
        cached = _build_binary_array(self._offsets[: self._size + 1], self._data).take(
            entries
        )
        if not is_miss.any():
            return cached
        new_encodings = self._encode(
            list(map(bytes.decode, utf8_values(words.filter(is_miss))))
        )
        self._store(slots[is_miss], tags[is_miss], new_encodings)
        return pc.replace_with_mask(cached, is_miss, new_encodings)

    def _store(self, slots: np.ndarray, tags: np.ndarray, encodings: pa.Array) -> None:
        ends = np.cumsum(pc.binary_length(encodings).to_numpy())
        if not self._has_room(len(ends), ends[-1]):
            self._slots.fill(0)
            self._size = 1
        if self._has_room(len(ends), ends[-1]):
            entries = self._size + np.arange(len(ends))
            used_bytes = self._offsets[self._size]
            self._slots[slots] = entries
            self._tags[entries] = tags
            self._offsets[entries + 1] = used_bytes + ends
            self._data[used_bytes : used_bytes + ends[-1]] = np.frombuffer(
                encodings.buffers()[2], np.uint8, ends[-1]
            )
            self._size += len(ends)

    def _has_room(self, n_words: int, n_bytes: int) -> bool:
        used_bytes = self._offsets[self._size]
        return self._size + n_words <= len(self._tags) and used_bytes + n_bytes <= len(
            self._data
        )
