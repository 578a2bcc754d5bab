"""Encode text with a tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from studytrail.llm.word_cache import WordCache, to_byte_strings

# Covers every ASCII whitespace character, adjacent to letters, digits and punctuation.
_WHITESPACE_PROBE = " It's  1 2\t3 .\n\n- \u00e9 \u0301x\r\nof the\x0bA\x0c! ! "


class TextEncoder:
    """Encodes texts as token ids, without special tokens or truncation.

    If the tokenizer splits on whitespace and discards it, words can be encoded independently. Each
    distinct word is then encoded once and cached, which is much faster.
    """

    def __init__(self, tokenizer_bytes: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = WordCache(self._encode_words)
        probe = pa.array([_WHITESPACE_PROBE])
        self._drops_spaces = np.array_equal(
            self._by_word(probe)[0], self._by_text(probe)[0]
        )

    def largest_id(self) -> int:
        """Return the largest token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids for each text. ``texts`` must not contain nulls."""
        return self._by_word(texts) if self._drops_spaces else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> list[np.ndarray]:
        return [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in texts.to_pylist()
        ]

    def _by_word(self, texts: pa.Array) -> list[np.ndarray]:
        packed = self._words.encode(pc.ascii_split_whitespace(texts))
        return [np.frombuffer(ids, np.uint32) for ids in packed]

    def _encode_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.intp), minlength=len(words)
        )
        return to_byte_strings(np.array(encoding.ids, np.uint32), token_counts)
