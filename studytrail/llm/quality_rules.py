"""Remove per-host boilerplate lines and filter out documents with too little content left.

Menus, footers and notices recur across the pages of a site, so lines are counted per host. Only
built-in Spark functions are used. Lines are counted by hash, and partial aggregation in each task
handles skew from hot hosts or lines. The texts are scanned once to compute metrics, and again to
compare near-duplicate candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from studytrail.llm.frames import (
    ROW_KEY,
    array_sum,
    document_id,
    materialize_for_join,
    let,
    row_key,
    sanitized_text,
)
from studytrail.llm.near_copies import find_near_duplicate_groups, compute_sketch
from studytrail.session import materialize

BASE_METRICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document quality filtering."""

    min_line_documents: int = 5
    """Remove lines found in at least this many distinct documents of a host, whatever its size."""
    near_copy_similarity: float = 0.8
    """Minimum shingle Jaccard similarity for two texts to be near-duplicates."""
    min_group_texts: int = 3
    """Minimum near-duplicates on one host to form a group. Group-specific lines are preserved."""
    min_words: int = 20
    """Minimum word count, both before and after boilerplate removal."""
    min_share_left: float = 0.3
    """A document is marked ``depleted`` if less than this fraction of its words remains."""
    repeat_window: int = 8
    """Length of the word n-grams that count as repeated if they occur twice in a text."""
    max_repeat_percent: int = 30
    """Maximum percentage of a document's words that may be in repeated n-grams."""


def evaluate_quality(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics for each document and decide whether to keep it.

    Returns ``doc_id`` and

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
      earlier line) and ``n_repeat_words``, all computed on the original text,
    - ``base_failed``: the original text is too short or too repetitive,
    - ``removed_lines``: zero-based indices of its boilerplate lines, and ``n_words_left``,
    - ``depleted``: too little text remains after removing those lines, and
    - ``kept``: neither ``base_failed`` nor ``depleted`` is true.

    Lines are compared after lowercasing, dropping non-alphanumeric characters and replacing each
    number with 0. A line with no letter or digit is never removed. Exact duplicates count as one
    document, so they are left to deduplication, and duplicate rows do not affect the result. A null
    host is treated like any other host. A null or empty text has no words and fails.

    A line is group-specific if it would fall below the threshold with each near-duplicate group
    counted as one document. The first member that passes the quality checks keeps those lines. So
    do members that would pass without them, so that deduplication does not see partial documents.
    The other members are marked ``depleted``.
    """
    profiles = materialize(
        docs.select(
            *_host_row_key(host),
            document_id(),
            xxhash64(host).alias("host"),
            _profile_text(col(host), thresholds.repeat_window).alias("profile"),
        )
    ).select(*ROW_KEY, "doc_id", "host", "profile.*")
    repeated_lines_df = _find_repeated_lines(
        profiles, docs.select(*_host_row_key(host), sanitized_text()), thresholds
    )
    n_words = col("n_words")
    repeated_lines = col("repeated")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    metrics = materialize(
        profiles.drop("host", "lines", "sketch")
        .join(repeated_lines_df, ROW_KEY, "left")
        .withColumn("base_failed", (n_words < thresholds.min_words) | is_repetitive)
    )

    def count_words_without(lines: Column) -> Column:
        return n_words - coalesce(array_sum(lines["words"]), lit(0))

    def is_depleted_without(lines: Column) -> Column:
        n_remaining = count_words_without(lines)
        is_too_short = (n_remaining < thresholds.min_words) | (
            n_remaining < thresholds.min_share_left * n_words
        )
        return (n_remaining < n_words) & is_too_short

    boilerplate_lines = F.filter(repeated_lines, lambda line: ~line["is_own"])
    sort_key = struct(col("doc_id").isNull(), *ROW_KEY)
    representatives = (
        metrics.where(col("group").isNotNull())
        .where(~col("base_failed") & ~is_depleted_without(boilerplate_lines))
        .groupBy("group")
        .agg(F.min(sort_key)["key_content"].alias("key_content"))
        .select("key_content", lit(True).alias("is_first"))
    )
    keeps_group_lines = col("is_first").isNotNull() | ~is_depleted_without(
        repeated_lines
    )
    return (
        metrics.join(materialize_for_join(representatives), "key_content", "left")
        .withColumn(
            "removed",
            when(keeps_group_lines, boilerplate_lines).otherwise(repeated_lines),
        )
        .select(
            "doc_id",
            *BASE_METRICS,
            "base_failed",
            coalesce("removed.number", array()).alias("removed_lines"),
            count_words_without(col("removed")).alias("n_words_left"),
            col("key_content").alias("content_hash"),
            is_depleted_without(col("removed")).alias("depleted"),
        )
        .withColumn("kept", ~col("base_failed") & ~col("depleted"))
    )


def clean_documents(
    docs: DataFrame,
    host: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns and without boilerplate."""
    changes = (
        evaluate_quality(docs, host, thresholds)
        .where(~col("kept") | (size("removed_lines") > 0))
        .select(*row_key(col("content_hash")), "kept", "removed_lines")
        .distinct()
    )
    keyed_docs = docs.select(*_host_row_key(host), struct("*").alias("row"))
    removed_indices = col("removed_lines")

    def remove_boilerplate(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    cleaned_text = when(removed_indices.isNull(), col("row.text")).otherwise(
        let(split("row.text", "\n"), remove_boilerplate)
    )
    return (
        keyed_docs.join(materialize_for_join(changes), ROW_KEY, "left")
        .where(coalesce("kept", lit(True)))
        .select(col("row").withField("text", cleaned_text).alias("row"))
        .select("row.*")
    )


def _host_row_key(host: str) -> list[Column]:
    return row_key(xxhash64(xxhash64(host), sanitized_text()))


def _find_repeated_lines(
    profiles: DataFrame, texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Collect the lines that meet the frequency threshold by row, with its ``group``, if any."""
    lines = profiles.select(*ROW_KEY, inline("lines")).where(col("line").isNotNull())
    is_frequent = col("documents") >= thresholds.min_line_documents
    doc_counts = lines.groupBy("line").agg(
        count_distinct("key_content").alias("documents")
    )
    frequent_hashes = materialize_for_join(doc_counts.where(is_frequent).select("line"))
    repeated_lines = materialize(lines.join(frequent_hashes, "line", "left_semi"))
    candidate_keys = repeated_lines.groupBy("key_content").agg(
        F.min("key_id").alias("key_id")
    )
    groups = find_near_duplicate_groups(
        profiles.join(materialize_for_join(candidate_keys), ROW_KEY, "left_semi"),
        texts,
        regexp_extract_all("text", lit(_WORD_PATTERN), 0),
        thresholds.near_copy_similarity,
        thresholds.min_group_texts,
    )
    lines_with_groups = repeated_lines.join(
        materialize_for_join(groups), "key_content", "left"
    )
    group_specific_lines = (
        lines_with_groups.groupBy("line")
        .agg(count_distinct(coalesce("group", "key_content")).alias("documents"))
        .where(~is_frequent)
    )
    is_group_specific = (col("group").isNotNull() & col("documents").isNotNull()).alias(
        "is_own"
    )
    return (
        lines_with_groups.join(
            materialize_for_join(group_specific_lines), "line", "left"
        )
        .groupBy(*ROW_KEY, "group")
        .agg(
            sort_array(collect_set(struct("number", "words", is_group_specific))).alias(
                "repeated"
            )
        )
    )


def _profile_text(host: Column, repeat_window: int) -> Column:
    """Compute a text's base metrics and sketch, plus each line's index, hash and word count."""

    def build_profile(lines: Column, line_words: Column, words: Column) -> Column:
        def profile_line(line: Column, index: Column) -> Column:
            return struct(
                index.alias("number"),
                _line_hash(host, line).alias("line"),
                size(line_words[index]).alias("words"),
            )

        non_blank_lines = F.filter(lines, lambda _, i: size(line_words[i]) > 0)
        metrics = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(sanitized_text(), lit(_SYMBOL_PATTERN)),
            size(non_blank_lines) - size(array_distinct(non_blank_lines)),
            _count_repeated_words(words, repeat_window),
        )
        return struct(
            *(
                metric.cast("long").alias(name)
                for name, metric in zip(BASE_METRICS, metrics)
            ),
            transform(lines, profile_line).alias("lines"),
            compute_sketch(words).alias("sketch"),
        )

    def tokenize_and_profile(lines: Column) -> Column:
        return let(
            transform(
                lines, lambda line: regexp_extract_all(line, lit(_WORD_PATTERN), 0)
            ),
            lambda line_words: let(
                flatten(line_words),
                lambda words: build_profile(lines, line_words, words),
            ),
        )

    return let(split(sanitized_text(), "\n"), tokenize_and_profile)


def _line_hash(host: Column, line: Column) -> Column:
    """Hash the host and normalised line. Return null if the line has no letter or digit."""
    alphanumeric = regexp_replace(lower(line), r"[^\p{L}\p{M}0-9]+", "")
    return let(
        regexp_replace(alphanumeric, "[0-9]+", "0"),
        lambda normalized: when(normalized != "", xxhash64(xxhash64(host), normalized)),
    )


def _count_repeated_words(words: Column, window_size: int) -> Column:
    """Count the words covered by n-grams of length ``window_size`` that occur more than once."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_ngram = get(sorted_ngrams, i - 1)["window"]
            next_ngram = get(sorted_ngrams, i + 1)["window"]
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        return array_sum(
            transform(
                starts,
                lambda start, i: least(get(starts, i + 1) - start, lit(window_size)),
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("window"), i.alias("start"))
        )
        all_distinct = size(array_distinct(ngrams)) == size(ngrams)
        return when(all_distinct, 0).otherwise(
            let(
                let(sort_array(indexed_ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )

    ngrams = transform(
        sequence(lit(1), size(words) - window_size + 1),
        lambda start: concat_ws(" ", F.slice(words, start, window_size)),
    )
    return when(size(words) > window_size, let(ngrams, count_from_ngrams)).otherwise(0)
