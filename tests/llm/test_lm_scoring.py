"""Test the interpolated n-gram model against a dictionary-based reference implementation."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from studytrail.llm import definitions, jobs
from studytrail.llm.lm_scoring import (
    InterpolationConfig,
    maximize_likelihood,
    score_documents,
)
from studytrail.llm.ngram_blocks import pack, unpack
from tests.llm.corpus import connect_duckdb, documents, edge_case_rows, write_corpus
from tests.support import assert_rows_equal


class ReferenceNgramModel:
    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.grams = Counter(
            ngram for text in texts for ngrams in self._grams(text) for ngram in ngrams
        )
        self.contexts = Counter(ngram[:-1] for ngram in self.grams.elements())
        self.uniform = 1 / (sum(len(ngram) == 1 for ngram in self.grams) + 1)

    def _grams(self, text: str | None):
        tokens = (
            ["begin"] * self.order + (text or "").encode().lower().split() + ["end"]
        )
        for i in range(self.order, len(tokens)):
            yield [
                tuple(tokens[i - context_len : i + 1])
                for context_len in range(self.order)
            ]

    def events(self, text: str | None):
        for ngrams in self._grams(text):
            context_counts = [self.contexts[ngram[:-1]] for ngram in ngrams]
            longest = max(
                length for length, count in enumerate(context_counts) if count
            )
            bucket = longest and 64 * longest + int(math.log2(context_counts[longest]))
            yield bucket, [
                self.uniform,
                *(self.grams[g] / max(n, 1) for g, n in zip(ngrams, context_counts)),
            ]


def _generate_markov_text(seed: int) -> str:
    """Generate text in which each word is usually determined by the previous two."""
    rng, states = random.Random(seed), [0, 1]
    for _ in range(rng.randrange(60)):
        use_context = rng.random() < 0.7
        states.append(
            (3 * states[-1] + states[-2]) % 12 if use_context else rng.randrange(14)
        )
    return " ".join(rng.choice(["w", "W"]) + str(state) for state in states)


@pytest.mark.parametrize(
    "model",
    [InterpolationConfig(), InterpolationConfig(2, block_bytes=900, shard_tokens=1500)],
)
def test_scores_and_weights_match_reference_model(spark, model):
    docs_df = documents(
        spark,
        [*edge_case_rows(), *((n, _generate_markov_text(n)) for n in range(100, 500))],
    )
    is_training = col("doc_id") % 5 != 0
    rows = docs_df.select(
        "doc_id", "text", is_training, pmod(xxhash64("doc_id"), 10)
    ).collect()
    scores_df, weights = score_documents(docs_df, is_training, model)

    reference = ReferenceNgramModel(
        [text for _, text, in_train, _ in rows if in_train], model.order
    )
    expected = [
        (
            doc_id,
            sum(
                math.log10(weights[bucket] @ probs)
                for bucket, probs in reference.events(text)
            ),
        )
        for doc_id, text, _, _ in rows
    ]
    assert_rows_equal(scores_df.select("doc_id", "score"), expected)

    retained_model = ReferenceNgramModel(
        [text for _, text, in_train, fold in rows if in_train and fold], model.order
    )
    validation_events = defaultdict(list)
    for text in (text for _, text, in_train, fold in rows if in_train and not fold):
        for bucket, estimates in retained_model.events(text):
            validation_events[bucket].append(estimates)
    assert len(validation_events) > 3 and weights.sum(axis=1) == pytest.approx(1)
    for bucket, events in validation_events.items():
        order_mask = np.arange(model.order + 1) <= bucket // 64 + 1
        expected_weights = maximize_likelihood(
            np.array(events), np.ones(len(events)), order_mask / order_mask.sum()
        )
        assert weights[bucket] == pytest.approx(expected_weights, abs=0.03)


def test_expectation_maximization_recovers_known_mixture():
    components = np.array([[0.7, 0.2, 0.1], [0.1, 0.1, 0.8]])
    counts = 1e6 * np.array([0.25, 0.75]) @ components
    fitted = maximize_likelihood(components.T, counts, np.array([0.5, 0.5]))
    assert fitted == pytest.approx([0.25, 0.75], abs=1e-3)


@pytest.mark.parametrize("corpus", ["odd", "sample"])
def test_unigram_columns_match_reference_sql(spark, tmp_path, medium_tables, corpus):
    data_dir = (
        medium_tables
        if corpus == "sample"
        else write_corpus(tmp_path, edge_case_rows())
    )
    scored = jobs.document_likelihoods(spark, data_dir).collect()
    expected = connect_duckdb(data_dir).execute(definitions.UNIGRAM_SCORES).fetchall()
    assert_rows_equal([row[:-1] for row in scored], expected)
    held_out = [row for row in scored if row.held_out]
    assert all(zlib.crc32(str(row.doc_id).encode()) % 10 == 0 for row in held_out)
    if corpus == "sample":
        assert sum(row.score for row in held_out) > sum(
            row.base_score for row in held_out
        )


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), lit(True)).scores.isEmpty()
    untrained_scores_df = score_documents(
        documents(spark, [(1, "a b")]), lit(False)
    ).scores
    assert_rows_equal(untrained_scores_df, [(1, 3, 0, 0, 0.0, 0.0)])


@pytest.mark.parametrize("numbers", [[], [0], [255, 256], [2**64 - 1, 0, 2**40]])
def test_pack_unpack_round_trip(numbers):
    assert unpack(pack(np.array(numbers, np.uint64))).tolist() == numbers
