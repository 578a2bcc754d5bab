"""Test the Jaccard join against a brute-force all-pairs comparison."""

from __future__ import annotations

import itertools
import random

import pytest

from studytrail.llm import jaccard_join as joins
from studytrail.llm import jobs
from studytrail.llm.jaccard_join import (
    LSHForestConfig,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, read_documents
from tests.support import assert_rows_equal


def _brute_force(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").lower().encode().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles = [get_shingles(text) for _, text in rows]
    clusters = [{n} for n in range(len(rows))]
    adjacency = [[] for _ in rows]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            adjacency[a].append(b)
            adjacency[b].append(a)
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    return [
        (
            doc_id,
            min((rows[n][0] for n in members if rows[n][0] is not None), default=None),
            len(neighbors),
            sum(rows[n][1] == text for n in neighbors),
        )
        for (doc_id, text), members, neighbors in zip(rows, clusters, adjacency)
    ]


def _apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}"
    return " ".join(words)


def _build_corpus() -> list[tuple]:
    words = random_text(10, 300).split()
    texts = [" ".join(words[8 * step : 8 * step + 100]) for step in range(12)]
    texts += [
        _apply_random_edits(random_text(11, 150), seed, seed % 4) for seed in range(70)
    ]
    texts += [f"{random_text(12, 60)} {random_text(100 + n, 15)}" for n in range(30)]
    texts += [" ".join(random_text(13, 54).split()[:length]) for length in (54, 44, 35)]
    texts += [
        "Short text",
        "short  TEXT",
        "short text too",
        "",
        _apply_random_edits(random_text(0, 60_000), 1, 500),
    ]
    return [*edge_case_rows(), *enumerate(texts, 100), (None, texts[0])]


@pytest.mark.parametrize("cell_places", [400, 9])
def test_clusters_and_edge_counts_match_brute_force(spark, either_join, cell_places):
    result_df = jaccard_join(
        documents(spark, _build_corpus()), LSHForestConfig(cell_places=cell_places)
    )
    assert_rows_equal(result_df, _brute_force(_build_corpus()))


def test_sample_documents_match_brute_force(spark, medium_tables):
    expected = _brute_force(read_documents(medium_tables))
    assert_rows_equal(jobs.near_duplicate_classes(spark, medium_tables), expected)


def _cluster_representatives(rows: list[tuple]) -> set[tuple]:
    return {
        row for row, result in zip(rows, _brute_force(rows)) if result[0] == result[1]
    }


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    docs_df = documents(spark, _build_corpus())
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df, documents(spark, _cluster_representatives(_build_corpus()))
    )


def test_oversized_buckets_do_not_change_clusters(spark, either_join):
    deduped_df = drop_near_duplicates(
        documents(spark, _build_corpus()), LSHForestConfig(cell_places=4)
    )
    assert_rows_equal(
        deduped_df, documents(spark, _cluster_representatives(_build_corpus()))
    )


def test_oversized_bucket_is_deduplicated_with_about_one_comparison_per_cell(
    spark, monkeypatch
):
    verify, pair_counts = joins._verify, []
    monkeypatch.setattr(
        joins,
        "_verify",
        lambda *args: pair_counts.append(args[0].count()) or verify(*args),
    )
    rows = [
        (seed, _apply_random_edits(random_text(11, 150), seed, 1))
        for seed in range(600)
    ]
    deduped_df = drop_near_duplicates(
        documents(spark, rows), LSHForestConfig(cell_places=5)
    )
    assert_rows_equal(deduped_df.select("doc_id"), [(0,)])
    assert sum(pair_counts) <= len(rows) / 5


@pytest.mark.parametrize(("edits", "levels"), [(1, 1), (22, 3)])
def test_prefixes_are_shortened_only_as_needed_to_find_matches(
    spark, monkeypatch, edits, levels
):
    verify, calls = joins._verify, []
    monkeypatch.setattr(
        joins, "_verify", lambda *args: calls.append(1) or verify(*args)
    )
    text = random_text(5, 1000)
    result_df = jaccard_join(
        documents(spark, [(1, text), (2, _apply_random_edits(text, 3, edits))])
    )
    assert_rows_equal(result_df, [(1, 1, 1, 0), (2, 1, 1, 0)])
    assert len(calls) == levels


def test_handles_empty_table_and_rejects_unreachable_recall(spark):
    assert jaccard_join(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="recall"):
        LSHForestConfig(threshold=0.1, trees=2)
