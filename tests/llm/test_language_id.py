"""Test language identification against a reference naive Bayes and on held-out documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from studytrail.llm import jobs, language_id
from studytrail.llm.language_id import (
    CharNgramHasher,
    identify_languages,
    train_language_model,
)
from tests.llm.corpus import documents, edge_case_rows, random_text, write_corpus
from tests.support import assert_rows_equal

EXAMPLES = [
    (1, "The cat sat on the mat, with 3 others.", "en"),
    (2, "Where is the other one?", "en"),
    (3, "Die Katze saß auf der Matte.", "de"),
    (4, "Кошка сидела на коврике.", "ru"),
]


def _grams(text: str) -> list[str]:
    cleaned = f" {re.sub(r'[\x00-`{-\x7f]+', ' ', text.lower()).strip()} "
    return [
        cleaned[i : i + n] for n in range(1, 5) for i in range(len(cleaned) - n + 1)
    ]


def test_posteriors_match_naive_bayes_regardless_of_chunk_size(spark, monkeypatch):
    unusable_rows = [(5, "no label", None), (6, None, "fr"), (7, "123", "fr")]
    hasher = CharNgramHasher(bits=22)
    model = train_language_model(
        documents(spark, EXAMPLES + unusable_rows), grams=hasher
    )
    assert model.languages == ("de", "en", "ru")
    texts = ["at", "Die", "e", "на", "q q!"]
    scores = []
    for language in model.languages:
        train_texts = [text for _, text, label in EXAMPLES if label == language]
        counts = Counter(ngram for text in train_texts for ngram in _grams(text))
        total = counts.total() + 0.1 * 2**22
        likelihoods = (
            math.prod((counts[g] + 0.1) / total for g in _grams(text)) for text in texts
        )
        scores.append([len(train_texts) * likelihood for likelihood in likelihoods])
    expected = (scores / np.sum(scores, axis=0)).T
    for chunk_size in (2**18, 3):
        monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", chunk_size)
        assert model.posteriors(pa.array(texts)) == pytest.approx(expected, abs=1e-4)


def test_long_text_is_not_truncated(spark):
    model = train_language_model(documents(spark, EXAMPLES))
    text = "the cat " * 40_000 + "кошка на коврике " * 80_000
    assert_rows_equal(
        identify_languages(documents(spark, [(1, text)]), model), [(1, "ru", 1.0)]
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs_df = documents(spark, edge_case_rows())
    alpha_flags = [any(map(str.isalpha, text or "")) for _, text in edge_case_rows()]
    assert_rows_equal(
        identify_languages(docs_df, train_language_model(docs_df)),
        [
            (row[0], "en" if has_alpha else "und", float(has_alpha))
            for row, has_alpha in zip(edge_case_rows(), alpha_flags)
        ],
    )
    untrained = train_language_model(documents(spark, []))
    assert_rows_equal(
        identify_languages(docs_df, untrained).drop("doc_id").distinct(), [("und", 0.0)]
    )
    assert identify_languages(documents(spark, []), untrained).isEmpty()


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="too many"):
        train_language_model(documents(spark, [(n, "a", str(n)) for n in range(300)]))


def test_held_out_accuracy_exceeds_95_percent(spark, medium_tables):
    table = pq.read_table(f"{medium_tables}/documents.parquet").to_pydict()
    labels = dict(zip(table["doc_id"], table["lang"]))
    held_out = jobs.document_languages(spark, medium_tables).where("held_out").collect()
    assert 200 < len(held_out) < 300
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, [(n, random_text(n, 30), f"lang{n}") for n in range(20)]
    )
    for row in jobs.document_languages(spark, data_dir).collect():
        assert (row.lang_pred == f"lang{row.doc_id}") != row.held_out
