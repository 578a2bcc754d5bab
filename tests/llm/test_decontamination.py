"""Test index-based decontamination against reference SQL and on injected benchmark passages."""

from __future__ import annotations

import random

import pytest

from studytrail.llm import definitions, jobs
from studytrail.llm.decontamination import (
    build_index,
    drop_contaminated,
    find_matches,
    measure_contamination,
    read_index,
)
from tests.llm.corpus import (
    benchmark_table,
    connect_duckdb,
    documents,
    edge_case_rows,
    random_text,
    write_corpus,
)
from tests.support import assert_rows_equal

ITEM = random_text(50, 20, 20)


def _assert_matches_reference(spark, data_dir: str) -> None:
    expected = (
        connect_duckdb(data_dir).execute(definitions.EXACT_CONTAMINATION).fetchall()
    )
    assert {row[-1] for row in expected} == {True, False}
    assert_rows_equal(
        jobs.benchmark_contamination(spark, data_dir).drop("n_near_items"), expected
    )


def test_edge_case_documents_and_items_match_reference(spark, tmp_path, either_join):
    rng, words = random.Random(3), ITEM.split()
    repetitive_texts = [
        " ".join(rng.choices("hhht", k=k)) for k in (16, 13, 5, 400, 900)
    ]
    items = [
        (9, ITEM),
        (10, ITEM),
        (10, "ÉCOLE"),
        (None, "two spaces"),
        (3, None),
        (4, "?!"),
    ]
    items += [
        (5, "so " * 13),
        (6, random_text(1, 40)),
        (7, "not in any text"),
        *enumerate(repetitive_texts[:3]),
    ]
    texts = [
        ITEM.upper().replace(" ", ",\n_"),
        " ".join(words[:12]),
        " ".join(words[:13] + ["between"] + words[7:]),
        f"{random_text(51, 380)} {ITEM}",
        f"{random_text(51, 381)} {ITEM}",
        "so " * 200,
        "école",
        *repetitive_texts[3:],
    ]
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 10_000]
    _assert_matches_reference(
        spark, write_corpus(tmp_path, [*rows, *enumerate(texts, 100)], items)
    )


def test_sample_documents_match_reference(spark, small_tables):
    _assert_matches_reference(spark, small_tables)


@pytest.mark.parametrize("slop", [0, 2])
def test_stored_index_finds_phrase_and_proximity_matches(spark, tmp_path, slop):
    words = ITEM.split()[:13]
    rows = [
        (n, " ".join([random_text(n, 60), *words[:1], *["filler"] * n, *words[1:]]))
        for n in range(4)
    ]
    build_index(
        documents(spark, [*rows, (9, " ".join(words[:0:-1]))]), f"{tmp_path}/index"
    )
    benchmark_df = spark.createDataFrame(benchmark_table([(7, " ".join(words))]))
    matches_df = find_matches(
        read_index(spark, f"{tmp_path}/index"), benchmark_df, slop=slop
    )
    assert_rows_equal(matches_df, [(n, 7, 60, 13, n) for n in range(slop + 1)])


def test_only_contaminated_rows_are_dropped(spark):
    clean_rows = [*edge_case_rows(), (50, f"{random_text(0, 60_000)} {ITEM}")]
    docs_df = documents(spark, [*clean_rows, (2**40, ITEM), (None, ITEM), (None, ITEM)])
    benchmark_df = spark.createDataFrame(benchmark_table([(1, ITEM)]))
    assert_rows_equal(
        drop_contaminated(docs_df, benchmark_df), documents(spark, clean_rows)
    )
    trailing_match_df = measure_contamination(build_index(docs_df), benchmark_df).where(
        "doc_id = 50"
    )
    assert_rows_equal(
        trailing_match_df.select("n_words", "n_hit", "items"), [(60_020, 20, [1])]
    )


def test_empty_tables(spark, tmp_path):
    assert jobs.benchmark_contamination(
        spark, write_corpus(tmp_path, [], [(1, ITEM)])
    ).isEmpty()
    no_items_df = jobs.benchmark_contamination(
        spark, write_corpus(tmp_path, [(1, ITEM)])
    )
    assert_rows_equal(
        no_items_df.select("n_words", "n_hit", "contaminated"), [(20, 0, False)]
    )
