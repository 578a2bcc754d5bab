"""Verify token IDs, offsets and decoded text against the SentencePiece library."""

from __future__ import annotations

import hashlib
import itertools
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from studytrail.llm import jobs
from studytrail.llm.batches import read_tokenizer
from studytrail.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, edge_case_rows, read_documents
from tests.support import assert_rows_equal


def _model(rule: str | None = None, **options: bool) -> bytes:
    """Return the serialized sample model, optionally with a built-in normalization rule."""
    model = read_tokenizer(jobs.PIECE_MODEL)
    if rule is None:
        return model
    spec = SentencePieceNormalizer(
        rule_name=rule, **options
    ).serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    return model + b"\x1a" + length_varint + spec


@pytest.mark.parametrize(
    ("rule", "options"),
    [
        (None, {}),
        ("nmt_nfkc", {"remove_extra_whitespaces": True}),
        ("nfkc_cf", {"remove_extra_whitespaces": False, "add_dummy_prefix": False}),
    ],
)
def test_ids_and_offsets_match_sentencepiece(rule, options):
    model = _model(rule, **options)
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_proto=model)
    fragments = [*"  \t\nabAΣé▁ﬁ㌔΅̣​\x01ｶﾞ가가🙂", "the ", "ｆｕｌｌ"]
    texts = [
        *EDGE_CASE_TEXTS[1:],
        *("".join(rng.choices(fragments, k=n % 25)) for n in range(1500)),
    ]
    for text, (ids, offsets) in zip(
        texts, PieceCodec(model).encode([t.encode() for t in texts])
    ):
        assert ids.tolist() == processor.encode(text, add_bos=True, add_eos=True)
        spans = processor.encode_as_offset_mapping(text.encode())["offsets"]
        assert list(itertools.pairwise(offsets[1:-1].tolist())) == list(
            map(tuple, spans)
        )


def test_offsets_refer_to_text_before_normalization():
    text = "ｔｈｅ   ﬁrst".encode()
    ((ids, offsets),) = PieceCodec(
        _model("nmt_nfkc", remove_extra_whitespaces=True)
    ).encode([text])
    substrings = [
        text[start:end].decode() for start, end in itertools.pairwise(offsets)
    ]
    assert substrings == ["", "ｔｈｅ", "   ﬁrst", ""]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, packed):
    encoded_df = encode_pieces(
        documents(spark, edge_case_rows()), jobs.PIECE_MODEL, packed, round_trip=True
    )
    expected = [
        (doc_id, (text or "").replace("▁", " ")) for doc_id, text in edge_case_rows()
    ]
    assert_rows_equal(encoded_df.select("doc_id", "decoded"), expected)
    assert_rows_equal(decode_pieces(encoded_df, jobs.PIECE_MODEL), expected)


def test_encode_and_decode_handle_empty_input(spark):
    assert encode_pieces(documents(spark, []), jobs.PIECE_MODEL).isEmpty()
    empty_ids_df = spark.createDataFrame(
        [(1, None), (None, [])], "doc_id long, ids array<int>"
    )
    assert_rows_equal(
        decode_pieces(empty_ids_df, jobs.PIECE_MODEL), [(1, ""), (None, "")]
    )


def test_round_trip_digests_match_sentencepiece(spark, small_tables):
    processor = SentencePieceProcessor(model_proto=_model())
    expected = []
    for doc_id, text in read_documents(small_tables):
        ids = processor.encode(text, add_bos=True, add_eos=True)
        buffers = np.array(ids, "<u4"), processor.decode(ids).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(buffer).hexdigest() for buffer in buffers),
            )
        )
    assert_rows_equal(
        jobs.piece_round_trip(spark, small_tables).drop("offsets_sha256"), expected
    )


def test_invalid_utf8_decodes_to_replacement_character(spark):
    # The text is deliberately invalid UTF-8.
    docs_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert (
        encode_pieces(docs_df, jobs.PIECE_MODEL, round_trip=True).first().decoded
        == "a\ufffdb"
    )
