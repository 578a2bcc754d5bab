"""Apply a SentencePiece model's normalisation while tracking each byte's source offset."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

SPACE_SYMBOL = "\u2581"

# Field numbers and enum values from the SentencePiece model protobuf.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_KIND, _USER_DEFINED = 1, 3, 4
_SPACE_AS_SUFFIX = 24
_CHARACTER_MAP = 2
_ADD_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

# Later protobuf fields override earlier ones, so appending these bytes to a serialized model
# makes it tokenize its input without normalising it.
NO_NORMALIZATION = bytes(
    [_NORMALIZER << 3 | 2, 6, _CHARACTER_MAP << 3 | 2, 0, _ADD_PREFIX << 3, 0]
    + [_SQUEEZE_SPACES << 3, 0]
)

_SPACE = ord(" ")

# (start offset, end offset, replacement bytes)
Rewrite = tuple[int, int, bytes]


class CharacterMap:
    """Compiled rewrite rules: a double-array trie over bytes, followed by the replacements."""

    def __init__(self, charsmap: bytes) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap, "<u4", trie_size // 4, offset=4).astype(
            np.int64
        )
        self._label = units & 0x800000FF
        self._ends_rule = (units >> 8 & 1).astype(bool)
        self._to_children = units >> 10 << ((units & 0x200) >> 6)
        self._value = units & 0x7FFFFFFF
        self._replacements = charsmap[4 + trie_size :]

    def rewrites(self, text: bytes) -> Iterator[Rewrite]:
        """Yield non-overlapping rewrites using leftmost-longest matching."""
        ends, values = self._longest_rules(np.frombuffer(text, np.uint8))
        consumed = 0
        for start in np.flatnonzero(ends).tolist():
            if start >= consumed:
                consumed = int(ends[start])
                offset = int(values[start])
                yield start, consumed, self._replacements[
                    offset : self._replacements.index(0, offset)
                ]

    def _longest_rules(self, text_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the longest match at each character with a vectorized, bytewise trie traversal."""
        ends, values = np.zeros((2, len(text_bytes)), np.int64)
        starts = np.flatnonzero(_is_utf8_start_byte(text_bytes))
        nodes = np.full(len(starts), self._to_children[0])
        depth = 0
        while len(starts):
            next_bytes = text_bytes[starts + depth]
            children = nodes ^ next_bytes
            has_child = self._label[children] == next_bytes
            starts = starts[has_child]
            children = children[has_child]
            nodes = children ^ self._to_children[children]
            depth += 1
            is_match = self._ends_rule[children]
            ends[starts[is_match]] = starts[is_match] + depth
            values[starts[is_match]] = self._value[nodes[is_match]]
            in_bounds = starts + depth < len(text_bytes)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return ends, values


class Normalizer:
    """Reproduces the normalisation that a SentencePiece model applies before tokenizing.

    Raises ``ValueError`` for models that treat whitespace as a suffix, leave whitespace unescaped,
    or have user-defined symbols that the character map would rewrite.
    """

    def __init__(self, model_proto: bytes) -> None:
        fields: dict[int, list] = {_PIECES: [], _TRAINER: [], _NORMALIZER: []}
        for field_number, value in _iter_protobuf_fields(model_proto):
            fields.setdefault(field_number, []).append(value)
        normalizer_spec = dict(_iter_protobuf_fields(b"".join(fields[_NORMALIZER])))
        charsmap = normalizer_spec.get(_CHARACTER_MAP)
        self._map = CharacterMap(charsmap) if charsmap else None
        self._add_prefix = normalizer_spec.get(_ADD_PREFIX, True)
        self._squeeze_spaces = normalizer_spec.get(_SQUEEZE_SPACES, True)
        trainer_spec = dict(_iter_protobuf_fields(b"".join(fields[_TRAINER])))
        if trainer_spec.get(_SPACE_AS_SUFFIX) or not normalizer_spec.get(
            _ESCAPE_SPACES, True
        ):
            raise ValueError(
                "only models that mark the space before a word are supported"
            )
        if self._map and any(map(self._rewrites_symbol, fields[_PIECES])):
            raise ValueError(
                "the model's character map rewrites one of its own symbols"
            )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return normalised text (spaces unescaped) and source offsets of each byte and the end."""
        positions = np.arange(len(text) + 1, dtype=np.int32)
        positions[:-1] *= _is_utf8_start_byte(np.frombuffer(text, np.uint8))
        offsets = np.maximum.accumulate(positions)
        rewrites = list(self._map.rewrites(text)) if self._map else []
        start_offset = (
            _skip_leading_spaces(text, rewrites) if self._squeeze_spaces else 0
        )
        if rewrites:
            text, offsets = _apply_rewrites(rewrites, text, offsets)
        if self._squeeze_spaces:
            text, offsets = _collapse_spaces(text, offsets)
        if self._add_prefix and offsets[-1]:
            text = b" " + text
            offsets = np.concatenate([np.int32([start_offset]), offsets])
        if SPACE_SYMBOL.encode() in text:
            text, offsets = _apply_rewrites(
                _iter_space_symbol_rewrites(text), text, offsets
            )
        if self._squeeze_spaces:
            text = text.rstrip(b" ")
        return text, offsets[: len(text) + 1]

    def _rewrites_symbol(self, piece: bytes) -> bool:
        fields = dict(_iter_protobuf_fields(piece))
        is_user_defined = fields.get(_PIECE_KIND) == _USER_DEFINED
        return is_user_defined and any(self._map.rewrites(fields[_PIECE_TEXT]))


def _is_utf8_start_byte(text_bytes: np.ndarray) -> np.ndarray:
    return text_bytes & 0xC0 != 0x80


def _skip_leading_spaces(text: bytes, rewrites: list[Rewrite]) -> int:
    """Return the offset of the first character that is not a space after rewriting."""
    rewrites_by_start = {
        start: (end, replacement) for start, end, replacement in rewrites
    }
    pos = 0
    while True:
        end, normalized = rewrites_by_start.get(pos, (pos + 1, text[pos : pos + 1]))
        if normalized != b" ":
            return pos
        pos = end


def _apply_rewrites(
    rewrites: Iterable[Rewrite], text: bytes, offsets: np.ndarray
) -> tuple[bytes, np.ndarray]:
    """Apply the rewrites, mapping each replacement's bytes to the start of the replaced span."""
    text_chunks, offset_chunks, consumed = [], [], 0
    for start, end, replacement in rewrites:
        text_chunks += [text[consumed:start], replacement]
        offset_chunks += [
            offsets[consumed:start],
            np.full(len(replacement), offsets[start]),
        ]
        consumed = end
    return b"".join([*text_chunks, text[consumed:]]), np.concatenate(
        [*offset_chunks, offsets[consumed:]]
    )


def _collapse_spaces(text: bytes, offsets: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Strip leading spaces and collapse consecutive spaces into one."""
    padded = np.frombuffer(b" " + text, np.uint8)
    keep_mask = (padded[1:] != _SPACE) | (padded[:-1] != _SPACE)
    return padded[1:][keep_mask].tobytes(), offsets[np.append(keep_mask, True)]


def _iter_space_symbol_rewrites(text: bytes) -> Iterator[Rewrite]:
    """Yield rewrites from ``SPACE_SYMBOL`` to a space, since the model treats them as identical."""
    symbol, end = SPACE_SYMBOL.encode(), 0
    while (start := text.find(symbol, end)) >= 0:
        end = start + len(symbol)
        yield start, end, b" "


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        wire_type = tag & 7
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
