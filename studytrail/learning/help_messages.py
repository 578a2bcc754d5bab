"""Detect help requests in student messages and extract their recurring themes."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode_outer,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    row_number,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from studytrail.functions.columns import flag, all_not_null
from studytrail.functions.payloads import with_payload_text
from studytrail.functions.times import days, parse_timestamp, time_literal
from studytrail.learning.classifier import (
    HELD_OUT_DAYS,
    EvaluationResult,
    evaluate,
    fit_and_predict,
)
from studytrail.operators.joins import null_safe_join
from studytrail.session import materialize, materialize_and_measure
from studytrail.sources.tables import latest_load

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}']+"
_NUM_HASH_FEATURES = 2**15

# A theme is an n-gram of these lengths that is frequent in help messages and rare in others.
_THEME_NGRAM_LENGTHS = range(2, 7)
_MIN_THEME_MESSAGES = 3
_MIN_THEME_LIFT = 2.0


def get_labeled_messages(messages_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return distinct inbound help and text messages, with ``label`` 1 for help requests."""
    message_type = col("message_type")
    inbound_df = messages_df.where(
        (col("direction") == "inbound") & message_type.isin("help", "text")
    )
    return (
        with_payload_text(inbound_df, "message_text", "text")
        .select(
            "student_id",
            parse_timestamp("message_ts").alias("message_ts"),
            flag(message_type == "help").alias("label"),
            "message_text",
            *extra_columns,
        )
        .where(all_not_null("student_id", "message_ts", "message_text"))
        .distinct()
    )


def _with_ngrams(df: DataFrame, lengths: range) -> DataFrame:
    """Add ``phrases``: all distinct word n-grams of the given ``lengths`` in ``message_text``."""
    words = col("_words")

    def build_ngrams(length: int) -> Column:
        if length == 1:
            return words
        start_words = F.slice(words, 1, greatest(size(words) - length + 1, lit(0)))
        return transform(
            start_words, lambda _, i: array_join(F.slice(words, i + 1, length), " ")
        )

    return (
        df.withColumn(
            "_words", regexp_extract_all(lower("message_text"), lit(_WORD_PATTERN), 0)
        )
        .withColumn("phrases", array_distinct(concat(*map(build_ngrams, lengths))))
        .drop("_words")
    )


def detect_help(messages_df: DataFrame) -> EvaluationResult:
    """Train a text classifier on messages over four weeks old and evaluate it on later ones."""
    cutoff = time_literal(latest_load(messages_df)) - days(HELD_OUT_DAYS)
    hashing_tf = HashingTF(
        inputCol="phrases", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    examples_df = hashing_tf.transform(
        _with_ngrams(get_labeled_messages(messages_df), range(1, 3))
    )
    examples_df = examples_df.drop("phrases").withColumn(
        "is_past", col("message_ts") < cutoff
    )
    return evaluate(fit_and_predict(examples_df, penalty=0.2))


def extract_help_themes(messages_df: DataFrame, top_k: int = 10) -> DataFrame:
    """Return help message themes with the ``top_k`` most affected activities for each.

    A high-volume activity would lead every theme by raw count, so activities are ranked by
    ``excess_messages``: the count above that expected from the theme's share of all help messages.
    Messages with no recurring phrase are grouped under a null theme.
    """
    is_help = col("label") == 1
    labeled_df, totals = materialize_and_measure(
        get_labeled_messages(messages_df, "activity_id"),
        help=count_if(is_help),
        other=count_if(~is_help),
    )
    help_df = labeled_df.where(is_help).withColumn("text_id", xxhash64("message_text"))
    themes_df = _assign_themes(labeled_df, totals["help"], totals["other"])
    counts_df = materialize(
        null_safe_join(help_df, themes_df, ["text_id"], "left")
        .groupBy("theme", "activity_id")
        .agg(
            count("*").alias("messages"), count_distinct("student_id").alias("students")
        )
    )
    theme_totals_df, activity_totals_df = (
        counts_df.groupBy(key).agg(F.sum("messages").alias(total_column))
        for key, total_column in (
            ("theme", "theme_messages"),
            ("activity_id", "activity_messages"),
        )
    )
    attributed_df = null_safe_join(
        counts_df.where(all_not_null("activity_id")),
        activity_totals_df,
        ["activity_id"],
    )
    expected_messages = (
        col("theme_messages") / totals["help"] * col("activity_messages")
    )
    rank_window = Window.partitionBy("theme").orderBy(
        desc("excess_messages"), "activity_id"
    )
    return (
        null_safe_join(attributed_df, theme_totals_df, ["theme"])
        .withColumn("excess_messages", col("messages") - expected_messages)
        .select(
            "theme",
            "theme_messages",
            "activity_id",
            "students",
            "messages",
            "excess_messages",
        )
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_k)
    )


def _assign_themes(
    labeled_df: DataFrame, help_total: int, other_total: int
) -> DataFrame:
    """Assign each distinct help text its highest-weighted phrase as its theme.

    Weight increases with phrase length, frequency in help messages and lift over other messages.
    So "will not open" outranks its sub-phrases, and greetings common to all messages are excluded.
    """
    help_count = col("in_help")
    other_count = col("in_other")
    texts_df = labeled_df.groupBy("message_text").agg(
        F.sum("label").alias("in_help"), F.sum(1 - col("label")).alias("in_other")
    )

    def explode_ngrams(df: DataFrame) -> DataFrame:
        text_id = xxhash64("message_text").alias("text_id")
        phrase = explode_outer("phrases").alias("theme")
        return _with_ngrams(df, _THEME_NGRAM_LENGTHS).select(
            text_id, phrase, help_count, other_count
        )

    # Smooth both rates equally, so that unrelated messages in either class can't suppress a phrase.
    smoothing = 1 / (help_total + other_total + 1)
    lift = (help_count / max(help_total, 1) + smoothing) / (
        other_count / max(other_total, 1) + smoothing
    )
    weight = help_count * size(split("theme", " ")) * log(lift)
    candidates_df = (
        explode_ngrams(texts_df)
        .groupBy("theme")
        .agg(F.sum(help_count).alias("in_help"), F.sum(other_count).alias("in_other"))
        .where((help_count >= _MIN_THEME_MESSAGES) & (lift >= _MIN_THEME_LIFT))
        .select("theme", weight.alias("weight"))
    )
    assignments_df = materialize(
        null_safe_join(
            explode_ngrams(texts_df.where(help_count > 0)), candidates_df, ["theme"]
        )
        .groupBy("text_id", help_count)
        .agg(F.max(struct("weight", "theme"))["theme"].alias("theme"))
    )
    # Recheck support: some phrases qualify by chance, but most of their texts have a better theme.
    theme_counts_df = assignments_df.groupBy("theme").agg(
        F.sum(help_count).alias("in_help")
    )
    recurring_df = theme_counts_df.where(help_count >= _MIN_THEME_MESSAGES).select(
        "theme"
    )
    return null_safe_join(assignments_df.drop("in_help"), recurring_df, ["theme"])
