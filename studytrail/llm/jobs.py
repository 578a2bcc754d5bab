"""Jobs that run each operator on a full table in a data directory, using production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, sha2, size, sort_array

from studytrail.llm.decontamination import build_index, measure_contamination
from studytrail.llm.frames import read_corpus_table
from studytrail.llm.html_extraction import extract_articles
from studytrail.llm.jaccard_join import jaccard_join
from studytrail.llm.language_id import identify_languages, train_language_model
from studytrail.llm.lm_scoring import score_documents
from studytrail.llm.quality_rules import BASE_METRICS, evaluate_quality
from studytrail.llm.secret_examples import generate_synthetic_findings
from studytrail.llm.secret_scan import scan_secrets, train_forest
from studytrail.llm.sentence_pieces import encode_pieces
from studytrail.llm.token_files import read_token_files, write_token_files
from studytrail.session import scratch_folder

# Tokenizer file names, relative to TOKENIZER_DIR.
WORD_TOKENIZER = "word_bpe_49k.json"
CHAT_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

END_OF_DOCUMENT_ID = 1
PROXIMITY_WORDS = 2


def token_file_listing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents to token files, then read back each document's position and checksum."""
    output_dir = output or scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, data_dir),
        output_dir,
        WORD_TOKENIZER,
        END_OF_DOCUMENT_ID,
    )
    tokenized_docs = read_token_files(spark, output_dir, packed=True)
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids, offsets and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    return encode_pieces(docs, PIECE_MODEL, packed=True, round_trip=True).select(
        "doc_id",
        "n_tokens",
        *(
            sha2(name, 256).alias(f"{name}_sha256")
            for name in ("ids", "decoded", "offsets")
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and redact credentials in each document."""
    classifier = train_forest(generate_synthetic_findings(spark))
    scan_results = scan_secrets(
        read_corpus_table(spark, data_dir), classifier, path="source"
    )
    n_secrets = size("secrets").cast("long").alias("n_secrets")
    return scan_results.select(
        "doc_id", "n_candidates", n_secrets, "secrets", "redacted"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard_join(read_corpus_table(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and predict on all of them."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, train_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = extract_articles(read_corpus_table(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and identify the leaked items."""
    index = build_index(read_corpus_table(spark, data_dir))
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    items = array_join(sort_array(col("items").cast("array<string>")), ",")
    return measure_contamination(index, benchmark, slop=PROXIMITY_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(items, 256).alias("items_sha256"),
        "contaminated",
        size("near_items").cast("long").alias("n_near_items"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 90% of the documents and score all of them."""
    held_out = _in_fold(0, of=10)
    scores = score_documents(read_corpus_table(spark, data_dir), ~held_out).scores
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics, detect per-source boilerplate and flag which documents to keep."""
    quality_results = evaluate_quality(
        read_corpus_table(spark, data_dir), host="source"
    )
    return quality_results.select(
        "doc_id",
        *BASE_METRICS,
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_lines_removed"),
        "n_words_left",
        "depleted",
    )


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership by CRC32 of the id, so other tools can reproduce it. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
