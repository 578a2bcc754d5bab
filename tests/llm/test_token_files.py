"""Verify token files against the tokenizers library, reading them with Spark and NumPy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from studytrail.llm import jobs
from studytrail.llm.__main__ import main
from studytrail.llm.batches import split_batches, read_tokenizer
from studytrail.llm.token_files import (
    read_manifest,
    read_token_files,
    write_token_files,
)
from studytrail.llm.word_cache import WordCache
from tests.llm.corpus import documents, edge_case_rows, random_text, read_documents
from tests.support import assert_rows_equal


def _load_encoder(tokenizer_file: str):
    tokenizer = Tokenizer.from_buffer(read_tokenizer(tokenizer_file))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("file", "end"), [(jobs.WORD_TOKENIZER, 1), (jobs.CHAT_TOKENIZER, 70_000)]
)
def test_stored_tokens_match_tokenizer_in_doc_id_order(spark, tmp_path, file, end):
    output_dir = str(tmp_path / "with space")
    encode = _load_encoder(file)
    write_token_files(
        documents(spark, edge_case_rows()), output_dir, file, end, shards=5
    )
    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    assert_rows_equal(
        [(row.doc_id, row.ids) for row in stored_rows],
        [(doc_id, [*encode(text), end]) for doc_id, text in edge_case_rows()],
    )
    doc_ids = [row.doc_id for row in stored_rows]
    assert doc_ids == [*sorted(doc_ids[:-1]), None]
    end_offsets = np.cumsum([row.n_tokens for row in stored_rows]).tolist()
    assert [row.start for row in stored_rows] == [0, *end_offsets[:-1]]


def test_shards_are_flat_arrays_and_orphan_files_are_ignored(spark, tmp_path):
    rows = [(n, random_text(n, n)) for n in range(40)]
    encode = _load_encoder(jobs.WORD_TOKENIZER)
    write_token_files(
        documents(spark, rows[::-1]), str(tmp_path), jobs.WORD_TOKENIZER, 1, shards=3
    )
    (tmp_path / "shard-000000-of-a-lost-task.tokens").write_bytes(bytes(10))
    shards = read_manifest(spark, str(tmp_path)).collect()
    assert len(shards) == 3
    for shard in shards:
        tokens = np.memmap(tmp_path / f"{shard.name}.tokens", "<u2", "r")
        offsets = np.memmap(tmp_path / f"{shard.name}.offsets", "<u8", "r")
        assert (len(offsets), offsets[-1]) == (shard.n_documents + 1, len(tokens))
        expected = [*encode(rows[shard.document_base + 1][1]), 1]
        assert tokens[offsets[1] : offsets[2]].tolist() == expected
    assert read_token_files(spark, str(tmp_path)).count() == 40


def test_empty_dataset_is_readable_and_not_overwritten(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path), jobs.WORD_TOKENIZER, 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, [(1, "a")]), str(tmp_path), jobs.WORD_TOKENIZER, 1
        )


def test_token_file_listing_matches_tokenizer(spark, small_tables):
    encode = _load_encoder(jobs.WORD_TOKENIZER)
    expected = []
    start = 0
    for doc_id, text in sorted(read_documents(small_tables)):
        ids = np.array([*encode(text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_rows_equal(jobs.token_file_listing(spark, small_tables), expected)


def test_cli_writes_token_files_and_listing(spark, tmp_path, small_tables):
    main(["token_file_listing", "--tables", small_tables, "--output", str(tmp_path)])
    listing_df = spark.read.parquet(f"{tmp_path}/result").drop("ids_crc32")
    assert_rows_equal(
        read_token_files(spark, f"{tmp_path}/files").drop("ids"), listing_df
    )
    assert listing_df.count() == len(read_documents(small_tables))


def test_word_cache_encodes_correctly_after_reset_at_capacity():
    cache = WordCache(
        lambda words: pa.array([word.encode() * 2 for word in words]), capacity=16
    )
    for seed in range(30):
        word_lists = [
            random_text(seed % 7, seed).split(),
            [],
            ["", "again", "long" * 20 * seed],
        ]
        expected = [
            "".join(word * 2 for word in words).encode() for words in word_lists
        ]
        assert cache.encode(pa.array(word_lists)) == expected


def test_batches_are_split_on_row_boundaries():
    batch = pa.record_batch({"text": ["a" * 500, None, "b", "c" * 90, "d"]})
    chunks = list(split_batches([batch, batch.slice(0, 0)], "text", limit=100))
    assert 1 < len(chunks) and pa.Table.from_batches(chunks) == pa.table(batch)
