"""Language identification using multinomial naive Bayes over hashed character n-grams.

The model is a log-probability matrix of shape (languages, hash buckets). Its size is independent of
corpus size, so counts are accumulated per task and summed by Spark, and the model is broadcast for
scoring.
"""

from __future__ import annotations

import string
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from studytrail.llm.batches import split_batches, utf8_values
from studytrail.llm.frames import document_id, sanitized_text

UNDETERMINED = "und"

_MAX_MODEL_CELLS = 2**25
_CHARACTERS_AT_ONCE = 2**18

# Sentinel bucket that holds each language's document count.
_DOC_COUNT_KEY = -1

_ASCII_NON_LETTERS_TO_SPACES = bytes(
    byte if byte > 127 or chr(byte) in string.ascii_letters else ord(" ")
    for byte in range(256)
)


@dataclass(frozen=True)
class CharNgramHasher:
    """Feature hasher that maps character n-grams of length 1 to ``longest`` to ``bits``-bit hashes.

    Text is lowercased, and each run of non-letter ASCII characters is collapsed to a single space.
    """

    longest: int = 4
    bits: int = 17

    def sparse_rows(
        self, texts: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield sparse matrices of bounded size that sum to the texts' n-gram counts.

        Each is a tuple of the slice of texts covered, the start offset of each text's entries, and
        each entry's bucket. N-grams that cross a text boundary go to an extra final bucket.
        """
        normalized = [
            f" {b' '.join(text.translate(_ASCII_NON_LETTERS_TO_SPACES).split()).decode()} "
            for text in utf8_values(pc.utf8_lower(texts))
        ]
        offsets = np.cumsum([0, *map(len, normalized)])
        concatenated = "".join(normalized) + " " * self.longest
        for chunk_start in range(0, offsets[-1], _CHARACTERS_AT_ONCE):
            chunk_size = min(_CHARACTERS_AT_ONCE, offsets[-1] - chunk_start)
            chunk = concatenated[chunk_start : chunk_start + chunk_size + self.longest]
            code_points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
            rows = slice(
                np.searchsorted(offsets, chunk_start, "right") - 1,
                np.searchsorted(offsets, chunk_start + chunk_size),
            )
            starts = np.maximum(offsets[rows] - chunk_start, 0)
            ends = offsets[1:][rows] - chunk_start
            hashes = np.zeros(chunk_size, np.uint32)
            for step in range(self.longest):
                hashes ^= hashes >> np.uint32(15)
                hashes += code_points[step : step + chunk_size]
                hashes *= np.uint32(0x9E3779B1)
                buckets = (hashes >> np.uint32(32 - self.bits)).astype(np.intp)
                cross_boundary = (ends[:, None] - np.arange(1, step + 1)).ravel()
                buckets[
                    cross_boundary[
                        (cross_boundary >= 0) & (cross_boundary < chunk_size)
                    ]
                ] = (2**self.bits)
                yield rows, starts, buckets


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier: languages in alphabetical order, with priors and n-gram probabilities."""

    grams: CharNgramHasher
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return posterior probabilities as an array of shape (texts, languages)."""
        scores = np.tile(self.log_priors, (len(texts), 1))
        for rows, starts, buckets in self.grams.sparse_rows(texts):
            for language_idx, weights in enumerate(self.log_probabilities):
                scores[rows, language_idx] += np.add.reduceat(
                    weights.take(buckets), starts
                )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    label: str = "lang",
    grams: CharNgramHasher = CharNgramHasher(),
    smoothing: float = 0.1,
) -> LanguageModel:
    """Train on the full text of every row with a non-null ``label`` and at least one letter.

    Rows are not deduplicated. Raises ``ValueError`` if there are so many distinct labels that the
    matrix would exceed 2**25 cells; reduce ``bits`` to fit more labels.
    """
    n_buckets = 2**grams.bits + 1
    examples = docs.select(
        col(label).cast("string").alias("language"), sanitized_text()
    ).dropna()
    if examples.select("language").distinct().count() * n_buckets > _MAX_MODEL_CELLS:
        raise ValueError(
            f"{label} has too many values for a model that is sent to every executor"
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ngram_counts = defaultdict(lambda: np.zeros(n_buckets, np.int64))
        doc_counts = Counter()
        for batch in split_batches(batches, "text"):
            batch = batch.filter(_has_letter(batch["text"]))
            for language in batch["language"].unique().to_pylist():
                texts = batch["text"].filter(pc.equal(batch["language"], language))
                doc_counts[language] += len(texts)
                for _, _, buckets in grams.sparse_rows(texts):
                    ngram_counts[language] += np.bincount(buckets, minlength=n_buckets)
        for language, bucket_counts in ngram_counts.items():
            nonzero_buckets = np.flatnonzero(bucket_counts[:-1])
            yield pa.record_batch(
                {
                    "language": pa.repeat(language, len(nonzero_buckets) + 1),
                    "bucket": np.append(nonzero_buckets, _DOC_COUNT_KEY).astype(
                        np.int32
                    ),
                    "count": np.append(
                        bucket_counts[nonzero_buckets], doc_counts[language]
                    ),
                }
            )

    totals = (
        examples.mapInArrow(count_ngrams, "language string, bucket int, count long")
        .groupBy("language", "bucket")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    languages = sorted(totals["language"].unique().to_pylist())
    count_matrix = np.zeros((len(languages), n_buckets))
    row_indices = pc.index_in(
        totals["language"], pa.array(languages, pa.string())
    ).to_numpy()
    count_matrix[row_indices, totals["bucket"].to_numpy()] = totals["count"].to_numpy()
    doc_counts = count_matrix[:, _DOC_COUNT_KEY]
    smoothed_counts = count_matrix[:, :-1] + smoothing
    log_probabilities = np.zeros(count_matrix.shape, np.float32)
    log_probabilities[:, :-1] = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(
        grams,
        tuple(languages),
        np.log(doc_counts / doc_counts.sum()),
        log_probabilities,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full text without a shuffle, returning ``doc_id``, ``lang_pred`` and ``score``.

    ``score`` is the predicted language's posterior probability; ties are broken alphabetically.
    Texts with no letters, or all texts if the model is empty, get ``UNDETERMINED`` and a score of 0.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (model.log_priors, model.log_probabilities)
    )
    grams, languages = model.grams, model.languages

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_model = LanguageModel(grams, languages, *broadcast_params.value)
        labels = pa.array([*languages, UNDETERMINED])
        for batch in split_batches(batches, "text"):
            label_indices = np.full(len(batch), len(languages))
            scores = np.zeros(len(batch))
            if languages:
                has_letter = _has_letter(batch["text"]).to_numpy(zero_copy_only=False)
                posteriors = local_model.posteriors(batch["text"].filter(has_letter))
                label_indices[has_letter], scores[has_letter] = posteriors.argmax(
                    axis=1
                ), posteriors.max(axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": labels.take(label_indices),
                    "score": scores,
                }
            )

    texts = docs.select(document_id(), sanitized_text())
    return texts.mapInArrow(
        predict_partition, "doc_id long, lang_pred string, score double"
    )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL")
