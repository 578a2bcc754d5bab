"""Detect credentials in documents, using a random forest to filter out false positives.

A high-recall regex extracts candidates. A random forest trained on labelled findings scores each by
length, character transitions, dictionary coverage, path and neighbouring words. The trees are
compiled to SQL, so a scan is a single projection of built-in Spark functions with no shuffle.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count_distinct,
    expr,
    get,
    inline,
    left,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from studytrail.llm.frames import document_id, let, sanitized_text
from studytrail.llm.secret_features import (
    CANDIDATE_PATTERN,
    CONTEXT_CHARACTERS,
    FEATURE_ARRAY,
    MIN_CANDIDATE_LENGTH,
)
from studytrail.session import materialize_and_measure

MASK = "[SECRET]"

_FINDING_COLUMNS = ["value", "before", "after", "path"]
_TREE_SPLIT_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)")

# Enough neighbouring candidates to fill the context window, even with no text between them.
_NEIGHBOURS = math.ceil(CONTEXT_CHARACTERS / MIN_CANDIDATE_LENGTH)


@dataclass(frozen=True)
class SecretForest:
    """A trained random forest. Each tree is SQL that predicts 1 or 0 from a ``features`` array."""

    trees: tuple[str, ...]

    def score_sql(self) -> str:
        """Return SQL for the fraction of trees that classify the ``candidate`` struct as secret."""
        votes = " + ".join(self.trees)
        return f"transform(array({FEATURE_ARRAY}), features -> ({votes}) / {len(self.trees)})[0]"


def train_forest(
    findings: DataFrame,
    num_trees: int = 25,
    max_depth: int = 10,
    max_findings: int = 200_000,
) -> SecretForest:
    """Train a random forest on labelled findings.

    Expects the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``. Rows without a
    value or label are skipped, and at most ``max_findings`` rows are sampled by hash. Raises
    ``ValueError`` unless both classes are present.
    """
    training_df, metrics = materialize_and_measure(
        findings.where((col("value") != "") & col("is_secret").isNotNull())
        .select(
            struct(*_FINDING_COLUMNS).alias("candidate"),
            expr("double(is_secret) AS label"),
        )
        .orderBy(xxhash64("candidate", "label"))
        .limit(max_findings)
        .select(expr(FEATURE_ARRAY).alias("features"), "label"),
        labels=count_distinct("label"),
    )
    if metrics["labels"] < 2:
        raise ValueError("the findings must include both secrets and false alarms")
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=1
    )
    model = classifier.fit(
        training_df.withColumn("features", array_to_vector("features"))
    )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretForest(tuple(map(_tree_to_sql, tree_dumps)))


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the next subtree in a tree's ``toDebugString`` output to a SQL expression."""
    line = next(lines)
    if (split := _TREE_SPLIT_PATTERN.search(line)) is None:
        return str(int(float(line.split()[-1])))
    left_sql = _tree_to_sql(lines)
    next(lines)
    return f"if(features[{split[1]}] <= {split[2]}D, {left_sql}, {_tree_to_sql(lines)})"


def score_findings(findings: DataFrame, forest: SecretForest) -> DataFrame:
    """Add a ``score`` from 0 to 1 to findings from any scanner. Null or empty values score 0."""
    rows = findings.select(
        struct("*").alias("row"), struct(*_FINDING_COLUMNS).alias("candidate")
    )
    score = when(col("candidate.value") != "", expr(forest.score_sql())).otherwise(0.0)
    return rows.select(col("row").withField("score", score).alias("row")).select(
        "row.*"
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Scan each document for secrets; ``path`` optionally names the source path column.

    Returns ``doc_id``, ``n_candidates``, ``secrets`` and ``redacted``. ``secrets`` holds the
    ``start`` (zero-based character offset), ``length`` and ``score`` of each candidate scoring
    above ``threshold``, but never its value. ``redacted`` replaces each secret with ``MASK``. Null
    text has no candidates and stays null; a null path matches none of the path features.
    """
    return _scan_documents(
        docs, document_id(), forest, path, threshold
    ).withColumnRenamed("row", "doc_id")


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Mask the secrets that ``scan_secrets`` detects in ``text``, keeping all rows and columns."""
    scanned = _scan_documents(docs, struct("*"), forest, path, threshold)
    rows = scanned.select(col("row").withField("text", col("redacted")).alias("row"))
    return rows.select("row.*")


def _scan_documents(
    docs: DataFrame,
    passthrough: Column,
    forest: SecretForest,
    path: str | None,
    threshold: float,
) -> DataFrame:
    """Split each text into candidates and gaps, score the candidates and build redacted text."""
    values = col("values")
    gaps = col("gaps")
    scores = col("scores")

    def build_candidate(value: Column, index: Column) -> Column:
        """Build a candidate struct with context on both sides, including other candidates.

        The context is concatenated from adjacent segments, because taking a substring by offset
        would rescan the text from the start for every candidate.
        """
        steps = range(1, _NEIGHBOURS + 1)
        preceding = (
            get(segments, index - n)
            for n in reversed(steps)
            for segments in (gaps, values)
        )
        following = (
            get(segments, index + n) for n in steps for segments in (gaps, values)
        )
        width = lit(CONTEXT_CHARACTERS)
        return struct(
            value.alias("value"),
            right(concat_ws("", *preceding, gaps[index]), width).alias("before"),
            left(concat_ws("", *following), width).alias("after"),
            "path",
        )

    def split_text(matches: Column) -> Column:
        gap_texts = when(
            size(matches) > 0, F.split(sanitized_text(), CANDIDATE_PATTERN)
        )
        return array(struct(matches.alias("values"), gap_texts.alias("gaps")))

    def build_span(score: Column, index: Column, ends: Column) -> Column:
        length = F.length(values[index]).alias("length")
        return struct(
            (ends[index] - length).alias("start"), length, score.alias("score")
        )

    def redact_candidate(score: Column, index: Column) -> Column:
        return concat(
            when(score > threshold, MASK).otherwise(values[index]), gaps[index + 1]
        )

    # Iterate over the scores: indexing would make the optimizer recompute the array per element.
    lengths = transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    spans = let(
        _prefix_sums(lengths),
        lambda ends: transform(
            scores, lambda score, index: build_span(score, index, ends)
        ),
    )
    secrets = F.filter(spans, lambda span: span["score"] > threshold)
    redacted = concat(gaps[0], concat_ws("", transform(scores, redact_candidate)))
    return (
        docs.select(
            passthrough.alias("row"),
            col("text").cast("string").alias("text"),
            (col(path) if path else lit(None)).cast("string").alias("path"),
        )
        .select(
            "*",
            inline(
                let(
                    regexp_extract_all(sanitized_text(), lit(CANDIDATE_PATTERN), 0),
                    split_text,
                )
            ),
        )
        .withColumn("candidates", transform(values, build_candidate))
        .withColumn(
            "scores", expr(f"transform(candidates, candidate -> {forest.score_sql()})")
        )
        .select(
            "row",
            size(values).cast("long").alias("n_candidates"),
            secrets.alias("secrets"),
            coalesce(redacted, "text").alias("redacted"),
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in O(log n) passes by doubling the stride on each pass."""

    def add_stride(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            sums,
            lambda total, index: total + coalesce(get(sums, index - stride), lit(0)),
        )

    def apply_strides(initial: Column) -> Column:
        exponents = sequence(lit(0), log2(size(initial) + 1).cast("int"))
        return aggregate(exponents, initial, add_stride)

    return let(values, apply_strides)
