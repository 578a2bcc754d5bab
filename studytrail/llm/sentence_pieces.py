"""SentencePiece encoding and decoding, with each piece's byte offset in the original text.

The offsets map a span in the raw text, such as a secret or an answer, to its tokens, even when
normalisation has changed the length of the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType
from sentencepiece import SentencePieceProcessor

from studytrail.llm.batches import (
    split_batches,
    encode_int_lists,
    int_lists_type,
    broadcast_model,
    read_tokenizer,
    utf8_values,
)
from studytrail.llm.frames import document_id, sanitized_text
from studytrail.llm.piece_normalizer import NO_NORMALIZATION, SPACE_SYMBOL, Normalizer
from studytrail.llm.word_cache import WordCache, to_byte_strings

_SPACES_AND_WORD = re.compile(rb" *[^ ]+| +")


class PieceCodec:
    """Encoder and decoder for a SentencePiece model.

    Text is normalised here to track its alignment, then segmented by the library. If no piece spans
    a word and the following space, encodings are cached so each distinct word is segmented once.
    """

    def __init__(self, model_proto: bytes) -> None:
        self._normalizer = Normalizer(model_proto)
        self._model = SentencePieceProcessor(model_proto=model_proto)
        self._cutter = SentencePieceProcessor(
            model_proto=model_proto + NO_NORMALIZATION
        )
        ids = range(self._model.get_piece_size())
        pieces = [self._model.id_to_piece(piece_id) for piece_id in ids]
        self._widths = np.array(
            [
                (
                    1
                    if self._model.is_byte(piece_id)
                    else _piece_byte_length(pieces[piece_id])
                )
                for piece_id in ids
            ],
            np.int32,
        )
        self._by_word = not any(
            SPACE_SYMBOL in piece.lstrip(SPACE_SYMBOL) for piece in pieces
        )
        self._words = WordCache(self._cut, capacity=2**20)
        self._begin, self._end = _pack_special_token(
            self._model.bos_id()
        ), _pack_special_token(self._model.eos_id())

    def encode(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token ids and byte offsets (each start, then the final end) per UTF-8 text."""
        normalized = [self._normalizer.normalize(text) for text in texts]
        segments = (self._split(text) for text, _ in normalized)
        encodings = self._words.encode(pa.array(segments, pa.list_(pa.binary())))
        for encoding, (_, alignment) in zip(encodings, normalized):
            ids, widths = (
                np.frombuffer(self._begin + encoding + self._end, np.int32)
                .reshape(-1, 2)
                .T
            )
            yield ids, alignment[np.concatenate([[0], np.cumsum(widths)])]

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ``ids`` to text."""
        return self._model.decode(ids.tolist()) if len(ids) else ""

    def _split(self, normalized: bytes) -> list[bytes]:
        return _SPACES_AND_WORD.findall(normalized) if self._by_word else [normalized]

    def _cut(self, segments: list[str]) -> pa.Array:
        """Encode each normalised segment as packed int32 pairs of piece id and byte width."""
        id_lists = self._cutter.encode(segments, num_threads=1)
        ids = np.fromiter(chain.from_iterable(id_lists), np.int32)
        widths = self._widths[ids]
        if (is_unknown := ids == self._model.unk_id()).any():
            surfaces = chain.from_iterable(
                self._cutter.encode(segments, out_type=str, num_threads=1)
            )
            widths[is_unknown] = np.fromiter(
                map(_piece_byte_length, surfaces), np.int32
            )[is_unknown]
        return to_byte_strings(
            np.column_stack([ids, widths]), np.fromiter(map(len, id_lists), np.intp)
        )


def _piece_byte_length(piece: str) -> int:
    return len(piece.replace(SPACE_SYMBOL, " ").encode())


def _pack_special_token(piece_id: int) -> bytes:
    return np.array([piece_id, 0], np.int32).tobytes() if piece_id >= 0 else b""


def encode_pieces(
    docs: DataFrame, model_file: str, packed: bool = False, round_trip: bool = False
) -> DataFrame:
    """Encode documents to ``doc_id``, ``n_tokens``, ``ids`` and ``offsets`` without a shuffle.

    Piece ``i`` maps to bytes ``offsets[i]`` to ``offsets[i + 1]`` of the UTF-8 text. The model's
    BOS and EOS ids are included, so null or empty text yields only those. Their spans are empty,
    as are the spans of all but the last piece of a character encoded with byte fallback.

    Both lists are arrays or, if ``packed``, binary strings of little-endian uint32 values, which
    are much cheaper to store. ``round_trip`` adds ``decoded``, the text decoded from the ids.
    """
    get_codec = broadcast_model(
        docs.sparkSession, PieceCodec, read_tokenizer(model_file)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, offsets = zip(*get_codec().encode(utf8_values(batch["text"])))
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": pa.array(map(len, ids), pa.int64()),
                "ids": encode_int_lists(ids, packed),
                "offsets": encode_int_lists(offsets, packed),
            }
            if round_trip:
                columns["decoded"] = pa.array(map(get_codec().decode, ids), pa.string())
            yield pa.record_batch(columns)

    list_type = int_lists_type(packed)
    schema = f"doc_id long, n_tokens long, ids {list_type}, offsets {list_type}"
    texts = docs.select(document_id(), sanitized_text())
    return texts.mapInArrow(
        encode_partition, f"{schema}, decoded string" if round_trip else schema
    )


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode packed or unpacked ``ids``, returning ``doc_id`` and ``text``.

    Null or empty ``ids`` decode to an empty string.
    """
    get_codec = broadcast_model(
        encoded.sparkSession, PieceCodec, read_tokenizer(model_file)
    )
    packed = isinstance(encoded.schema["ids"].dataType, BinaryType)

    def unpack(ids: bytes | list[int] | None) -> np.ndarray:
        return (
            np.frombuffer(ids or b"", "<u4")
            if packed
            else np.array(ids or [], np.int64)
        )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (get_codec().decode(unpack(ids.as_py())) for ids in batch["ids"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    return encoded.select(document_id(), "ids").mapInArrow(
        decode_partition, "doc_id long, text string"
    )
