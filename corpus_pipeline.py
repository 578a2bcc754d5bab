"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the Spark session, the output of the previous stage, and the data directory.
Stage outputs are materialized as Parquet, so executor loss recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from studytrail.llm.decontamination import drop_contaminated
from studytrail.llm.frames import read_corpus_table
from studytrail.llm.jaccard_join import drop_near_duplicates
from studytrail.llm.jobs import PIECE_MODEL
from studytrail.llm.quality_rules import clean_documents
from studytrail.llm.secret_examples import generate_synthetic_findings
from studytrail.llm.secret_scan import redact_secrets, train_forest
from studytrail.llm.sentence_pieces import encode_pieces
from studytrail.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop short, repetitive or heavily stripped documents."""
    return _recompute_n_chars(clean_documents(docs, host="source"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return _recompute_n_chars(
        redact_secrets(
            docs, train_forest(generate_synthetic_findings(spark)), path="source"
        )
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs, their byte offsets, and the decoded text."""
    return encode_pieces(docs, PIECE_MODEL, packed=True, round_trip=True)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", mask_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
