"""Score documents with an n-gram language model smoothed by deleted interpolation.

Follows Jelinek and Mercer, "Interpolated Estimation of Markov Source Parameters from Sparse Data"
(1980). A token's probability is a mixture of a uniform distribution and the maximum-likelihood
estimates of each order. Mixture weights are bucketed by the length of the longest context seen in
training and by its frequency, in powers of two. To fit the weights, part of the training data is
held out (``DELETED``) from the counts, and expectation-maximisation (EM) maximises its likelihood.
The final counts use all training data.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, shiftright, size, when, xxhash64

from studytrail.functions.columns import union_by_name
from studytrail.llm.frames import document_id, sanitized_text
from studytrail.llm.ngram_blocks import (
    DELETED,
    PARTS,
    RETAINED,
    UNSEEN,
    TokenBlock,
    count_ngrams,
    write_blocks,
)

BASE_SMOOTHING = 0.1

_FREQUENCY_BUCKETS = 64

# Held-out events with similar estimates are binned and represented by their mean, which bounds the
# number of events per bucket regardless of corpus size. Estimates are converted to negative log2
# probabilities and summed as fixed-point integers so the result does not depend on task order.
_CELLS_PER_HALVING = 2
_UNSEEN_BUCKET = 127
_FIXED_POINT_SCALE = 1024

_EM_TOLERANCE = 1e-5


@dataclass(frozen=True)
class InterpolationConfig:
    """Model hyperparameters, and the block and shard sizes used for counting."""

    order: int = 3
    deleted_one_in: int = 10
    """Hold out one in this many training documents, selected by hash, to fit the weights."""
    block_bytes: int = 4 * 2**20
    shard_tokens: int = 1_000_000

    def __post_init__(self) -> None:
        if not 1 <= self.order <= 5:
            raise ValueError("the order must be between 1 and 5")


class _CorpusSizes(NamedTuple):
    """Size of the corpus that a set of n-gram counts was computed from."""

    tokens: int
    documents: int
    vocabulary: int


class ScoredCorpus(NamedTuple):
    """Document scores and the fitted mixture weights."""

    scores: DataFrame
    weights: np.ndarray
    """Shape (buckets, components), with the uniform component first, then each order. A context of
    ``k`` tokens that occurs ``c`` times maps to bucket ``64 * k + floor(log2(c))``."""


def score_documents(
    docs: DataFrame,
    is_training: Column,
    config: InterpolationConfig = InterpolationConfig(),
) -> ScoredCorpus:
    """Train on the rows where ``is_training`` is true, then score all rows.

    Each text is tokenized into words, with A-Z lowercased, plus an end token. The output columns
    are ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``score`` (the log10 probability of the text) and ``base_score`` (the same under a unigram
    model with additive smoothing).

    A null or empty text has only the end token. Duplicate rows are counted each time. All
    out-of-vocabulary words share the probability of one extra vocabulary entry; with no training
    data that probability is 1 and all scores are 0.
    """
    is_held_out = pmod(xxhash64(document_id()), config.deleted_one_in) == 0
    part = when(is_training, when(is_held_out, DELETED).otherwise(RETAINED)).otherwise(
        UNSEEN
    )
    texts = docs.select(document_id(), sanitized_text(), part.alias("part"))
    blocks = write_blocks(texts, config.block_bytes)
    part_sizes = np.zeros((len(PARTS), 2), np.int64)
    for row in (
        blocks.groupBy("part").agg(F.sum("n_tokens"), F.sum(size("doc_ids"))).collect()
    ):
        part_sizes[row.part] = row[1:]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        4 * parallelism, int(part_sizes[:, 0].sum()) // config.shard_tokens
    )
    counts_by_order = [
        count_ngrams(blocks, order, num_shards) for order in range(1, config.order + 1)
    ]
    vocab_sizes = (
        counts_by_order[0]
        .agg(F.sum("n_different_retained"), F.sum("n_different"))
        .fillna(0)
        .first()
    )
    ngram_counts = union_by_name(counts_by_order)
    retained_sizes = _CorpusSizes(*part_sizes[RETAINED].tolist(), vocab_sizes[0])
    training_sizes = _CorpusSizes(
        *(part_sizes[RETAINED] + part_sizes[DELETED]).tolist(), vocab_sizes[1]
    )
    weights = _fit_weights(blocks, ngram_counts, retained_sizes, config.order)
    return ScoredCorpus(
        _score_blocks(blocks, ngram_counts, training_sizes, weights), weights
    )


def _estimate_probabilities(
    block: TokenBlock, counts: list[np.ndarray], sizes: _CorpusSizes
) -> tuple[np.ndarray, list]:
    """Return each token's bucket and its probability under each mixture component."""
    context_counts = np.full(len(counts[0]), float(sizes.tokens))
    buckets = np.zeros(len(context_counts), np.int64)
    estimates = [np.float64(1 / (sizes.vocabulary + 1))]
    for context_length, count in enumerate(counts):
        estimates.append(count / np.maximum(context_counts, 1))
        if context_length:
            log_frequency = np.frexp(context_counts)[1] - 1
            np.copyto(
                buckets,
                _FREQUENCY_BUCKETS * context_length + log_frequency,
                where=context_counts > 0,
            )
        context_counts = block.shifted(count, sizes.documents)
    return buckets, estimates


def _uniform_weights(order: int) -> np.ndarray:
    """Return per-bucket weights, uniform over the components whose context was observed."""
    context_lengths = np.arange(order * _FREQUENCY_BUCKETS) // _FREQUENCY_BUCKETS
    is_active = np.arange(order + 1) <= context_lengths[:, None] + 1
    return is_active / is_active.sum(axis=1, keepdims=True)


def _fit_weights(
    blocks: DataFrame, ngram_counts: DataFrame, retained_sizes: _CorpusSizes, order: int
) -> np.ndarray:
    """Count the held-out events and fit each bucket's mixture weights to them."""
    sum_columns = [f"halvings_{i}" for i in range(order)]

    def count_events(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = TokenBlock(rows.to_pylist()[0])
        counts = [block.counts(n, responses, "retained") for n in range(1, order + 1)]
        event_keys, estimates = _estimate_probabilities(block, counts, retained_sizes)
        neg_log_probs = [
            -np.log2(np.maximum(probs, 2.0**-_UNSEEN_BUCKET)) for probs in estimates[1:]
        ]
        for values in neg_log_probs:
            event_keys = event_keys << 8 | (values * _CELLS_PER_HALVING).astype(
                np.int64
            )
        event_keys, bin_indices, event_counts = np.unique(
            event_keys, return_inverse=True, return_counts=True
        )
        fixed_point_sums = (
            np.rint(np.bincount(bin_indices, values) * _FIXED_POINT_SCALE)
            for values in neg_log_probs
        )
        totals = {
            name: total.astype(np.int64)
            for name, total in zip(sum_columns, fixed_point_sums)
        }
        return pa.table({"event": event_keys, "times": event_counts, **totals})

    def fit_bucket(key: tuple, events: pa.Table) -> pa.Table:
        bucket, events = key[0].as_py(), events.sort_by("event")
        event_counts = events["times"].to_numpy()
        means = (
            2.0 ** -(events[name].to_numpy() / _FIXED_POINT_SCALE / event_counts)
            for name in sum_columns
        )
        estimates = np.column_stack(
            [np.full(len(event_counts), 1 / (retained_sizes.vocabulary + 1)), *means]
        )
        bucket_weights = maximize_likelihood(
            estimates, event_counts, _uniform_weights(order)[bucket]
        )
        return pa.table({"bucket": [bucket], "weights": [bucket_weights]})

    is_held_out = col("part") == DELETED
    fitted_weights = (
        _cogroup_with_counts(
            blocks.where(is_held_out), ngram_counts.where(is_held_out).drop("totals")
        )
        .applyInArrow(
            count_events,
            ", ".join(f"{name} long" for name in ("event", "times", *sum_columns)),
        )
        .groupBy("event")
        .agg(*(F.sum(name).alias(name) for name in ("times", *sum_columns)))
        .withColumn("bucket", shiftright("event", 8 * order))
        .groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
    )
    weights = _uniform_weights(order)
    # Buckets with no held-out events fall back to the nearest fitted bucket of lower frequency.
    for bucket, bucket_weights in sorted(fitted_weights.collect()):
        weights[bucket : (bucket // _FREQUENCY_BUCKETS + 1) * _FREQUENCY_BUCKETS] = (
            bucket_weights
        )
    return weights


def maximize_likelihood(
    estimates: np.ndarray, event_counts: np.ndarray, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit mixture weights by running expectation-maximisation until convergence.

    ``estimates`` has shape (events, components), and ``event_counts`` holds each event's frequency.
    ``initial_weights`` also acts as one pseudo-observation, keeping every active weight above zero.
    """
    weights = initial_weights
    while True:
        expected_counts = (
            weights * ((event_counts / (estimates @ weights)) @ estimates)
            + initial_weights
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            return weights


def _score_blocks(
    blocks: DataFrame,
    ngram_counts: DataFrame,
    training_sizes: _CorpusSizes,
    weights: np.ndarray,
) -> DataFrame:
    order = weights.shape[1] - 1
    smoothed_total = training_sizes.tokens + BASE_SMOOTHING * (
        training_sizes.vocabulary + 1
    )
    if not training_sizes.tokens:
        weights = np.eye(1, order + 1)

    def score_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = TokenBlock(rows.drop_columns("doc_ids").to_pylist()[0])
        counts = [block.counts(n, responses, "totals") for n in range(1, order + 1)]
        buckets, estimates = _estimate_probabilities(block, counts, training_sizes)
        interpolated_probs = sum(
            weights[:, i][buckets] * estimate for i, estimate in enumerate(estimates)
        )
        unigram_probs = (counts[0] + BASE_SMOOTHING) / smoothed_total
        return pa.table(
            {
                "doc_id": rows["doc_ids"][0].values,
                "n_tokens": block.lengths,
                "n_known": np.add.reduceat(counts[0] > 0, block.starts, dtype=np.int64),
                "train_tokens": np.full(len(block.lengths), training_sizes.tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs), block.starts),
                "score": np.add.reduceat(np.log10(interpolated_probs), block.starts),
            }
        )

    return _cogroup_with_counts(blocks, ngram_counts.drop("retained")).applyInArrow(
        score_block,
        "doc_id long, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double",
    )


def _cogroup_with_counts(blocks: DataFrame, ngram_counts: DataFrame):
    return blocks.groupBy("block").cogroup(ngram_counts.groupBy("block"))
