"""Test the quality rules against reference SQL and on hosts with injected boilerplate."""

from __future__ import annotations

import random

import pytest

from studytrail.llm import definitions, jobs
from studytrail.llm.quality_rules import clean_documents, evaluate_quality
from tests.llm.corpus import (
    connect_duckdb,
    documents,
    edge_case_rows,
    random_text,
    write_corpus,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("corpus", ["odd", "sample"])
def test_quality_metrics_match_reference_sql(spark, tmp_path, small_tables, corpus):
    rng = random.Random(4)
    texts = [
        "".join(rng.choices(["a ", "a ", "b\n", "# ", "\n", " "], k=n))
        for n in range(150)
    ]
    texts += [
        "w " * 8,
        "w " * 9,
        f"{random_text(1, 15)} {random_text(2, 70)} {random_text(1, 15)}",
    ]
    rows = [row for row in edge_case_rows() if len(row[1] or "") < 10_000] + list(
        enumerate(texts, 100)
    )
    data_dir = small_tables if corpus == "sample" else write_corpus(tmp_path, rows)
    actual = jobs.document_quality(spark, data_dir).collect()
    expected = (
        connect_duckdb(data_dir).execute(definitions.TEXT_QUALITY_MEASURES).fetchall()
    )
    assert_rows_equal([row[:7] for row in actual], expected)
    assert not any(row.kept and row.base_failed for row in actual)


def test_removes_host_boilerplate_and_drops_documents_with_little_text_left(
    spark, either_join
):
    footer = random_text(99, 90, 90)

    def make_page(n: int, n_words: int) -> str:
        return f"{('Home | News', 'HOME - news ')[n % 2]}\n{random_text(n, n_words)}\n---\nVisitor no. {n}"

    rows = [(n, make_page(n, 30), "en", None) for n in range(5)]
    rows += [
        (10 + n, f"{random_text(n, n_words)}\n{footer}")
        for n, n_words in enumerate([0, 19, 25, 39, 99])
    ]
    other_host_rows = [(20 + n, make_page(n, 30), "en", "small") for n in range(4)]
    duplicates = [(30 + n % 8, random_text(7, 25), "en", "small") for n in range(12)]
    expected = [(n, f"{random_text(n, 30)}\n---", "en", None) for n in range(5)]
    expected += [
        (13, random_text(3, 39)),
        (14, random_text(4, 99)),
        *other_host_rows,
        *duplicates,
    ]
    docs_df = documents(spark, rows + other_host_rows + duplicates)
    cleaned_df = clean_documents(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert_rows_equal(
        cleaned_df.drop("n_chars"), documents(spark, expected).drop("n_chars")
    )


@pytest.mark.parametrize("unrelated", [0, 1000])
def test_boilerplate_threshold_is_independent_of_host_size(spark, unrelated):
    rows = [
        (n, "Read more\n" * (n < 5) + random_text(n, 30 if n else 19)) for n in range(6)
    ]
    rows += [
        (n, "Sign in\n" * (n < 10) + random_text(n, 30))
        for n in range(6, 10 + unrelated)
    ]
    changed_df = evaluate_quality(documents(spark, rows)).where(
        "size(removed_lines) > 0 OR NOT kept"
    )
    actual = sorted(changed_df.select("doc_id", "removed_lines", "kept").collect())
    assert actual == [(n, [0], n > 0) for n in range(5)]


def test_keeps_one_near_duplicate_with_host_boilerplate_removed(spark, either_join):
    article = random_text(1, 120)
    notice = random_text(2, 120)
    menu = "Home | News"
    rows = [(n, f"{menu}\n{article}\n{random_text(100 + n, 2)}") for n in range(30)]
    rows += [(n, f"{menu}\n{random_text(n, 80)}\n{notice}") for n in range(40, 44)]
    rows += [(n, f"{notice}\n{random_text(n, 2)}") for n in range(50, 56)]
    expected = [
        (0, f"{article}\n{random_text(100, 2)}"),
        *((n, random_text(n, 80)) for n in range(40, 44)),
    ]
    assert_rows_equal(
        clean_documents(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_near_duplicates_take_priority_over_quoting_page_and_are_not_fragmented(spark):
    article = random_text(1, 120)
    prefix = random_text(2, 60)
    suffix = random_text(3, 60, 60)
    quoted = [(n, f"{article}\n{random_text(100 + n, 2)}") for n in range(1, 5)]
    edited = [(n, f"{prefix}\n{suffix} {random_text(n, 1)}") for n in range(10, 16)]
    docs_df = documents(
        spark, [(0, f"{random_text(4, 200)}\n{article}"), *quoted, *edited]
    )
    expected = [(0, random_text(4, 200)), quoted[0], *edited]
    assert_rows_equal(clean_documents(docs_df).select("doc_id", "text"), expected)


def test_handles_edge_case_rows_and_empty_table(spark):
    long_rows = [row for row in edge_case_rows() if len((row[1] or "").split()) >= 20]
    assert_rows_equal(
        clean_documents(documents(spark, edge_case_rows())), documents(spark, long_rows)
    )
    assert clean_documents(documents(spark, [])).isEmpty()
