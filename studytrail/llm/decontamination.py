"""Detect benchmark contamination in training documents using a positional inverted index.

The index is a table with one posting (term, document, position) per word in the corpus. A phrase
search first intersects the posting lists of the phrase's two rarest terms, offset by their distance
in the phrase. The long posting lists of common terms are checked only for the few remaining
candidate documents. Postings are never partitioned by term alone, so frequent words do not become
hot keys. Only built-in Spark functions are used.

Words are runs of ASCII alphanumeric and non-ASCII characters. Only A to Z are lowercased. A term is
a word's 64-bit hash, which is much cheaper to store, scan and join.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from studytrail.llm.frames import (
    ROW_KEY,
    document_id,
    materialize_for_join,
    let,
    row_key,
    sanitized_text,
)
from studytrail.session import materialize, scratch_folder

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Sentinel appended to each document; its position equals the document's word count.
_END_SENTINEL = ""
_POSTING_SCHEMA = "term long, doc_id long, content_hash long, position int"

# Posting lists are intersected in buckets of this many positions to bound the work per join key.
_POSITION_BUCKET_SIZE = 64


def build_index(docs: DataFrame, index_dir: str | None = None) -> DataFrame:
    """Write a posting for every word of every document to a new directory and return the index.

    Without ``index_dir``, the index lasts until the application ends. Otherwise, ``read_index`` can
    reload it to check a new benchmark without rescanning the corpus.
    """
    spark = docs.sparkSession
    index_dir = index_dir or scratch_folder(spark, "postings")
    hashed_docs = docs.select(
        document_id(), _content_hash().alias("content_hash"), sanitized_text()
    )
    postings = hashed_docs.select(
        "doc_id",
        "content_hash",
        posexplode(concat(_words(), array(lit(_END_SENTINEL)))).alias(
            "position", "word"
        ),
    ).select(
        _term_hash(col("word")).alias("term"), "doc_id", "content_hash", "position"
    )
    postings.write.option("parquet.dictionary.page.size", 2**23).parquet(index_dir)
    return read_index(spark, index_dir)


def read_index(spark: SparkSession, index_dir: str) -> DataFrame:
    """Read an index written by ``build_index``."""
    postings = spark.read.schema(_POSTING_SCHEMA).parquet(index_dir)
    return postings.select("term", "doc_id", *row_key(col("content_hash")), "position")


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find every occurrence of a benchmark's word n-grams in the indexed documents.

    ``benchmark`` has ``item_id`` and ``text``. Each item is split into sliding windows of
    ``window_size`` words; a shorter item yields one window, and an item with no words yields none.

    Returns ``doc_id``, ``item_id``, ``start`` and ``length`` in words, and ``displacement``, which
    is 0 for an exact match. For a proximity match it is the largest distance of any word from its
    expected position relative to the rarest word, at most ``slop``. Matches from duplicate rows are
    deduplicated.
    """
    windows = _windows(benchmark, window_size)
    return (
        _search_phrases(index, windows, slop)
        .join(_get_phrase_items(windows), "phrase")
        .select("doc_id", "item_id", "start", "length", "displacement")
    )


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    slop: int = 0,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Measure each indexed row's overlap with the benchmark, matching as ``find_matches`` does.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by an exact match), ``items`` (sorted
    ids of exactly matched items), ``near_items`` (items matched only within ``slop``),
    ``contaminated`` (``n_hit`` is nonzero and at least ``percent`` percent of ``n_words``) and
    ``content_hash``. An item with a null id counts toward ``n_hit`` but is not listed.
    """
    windows = _windows(benchmark, window_size)
    matches = materialize(_search_phrases(index, windows, slop))
    is_exact = col("displacement") == 0
    matched_items = (
        matches.join(_get_phrase_items(windows), "phrase")
        .groupBy(*ROW_KEY)
        .agg(
            sort_array(collect_set(when(is_exact, col("item_id")))).alias("exact"),
            sort_array(collect_set("item_id")).alias("matched"),
        )
    )
    match_stats = matched_items.join(
        _count_matched_words(matches.where(is_exact)), ROW_KEY, "left"
    )
    n_words = col("position").cast("long")
    n_hit = coalesce("hit_words", lit(0))
    return (
        index.where(col("term") == _term_hash(lit(_END_SENTINEL)))
        .join(materialize_for_join(match_stats), ROW_KEY, "left")
        .select(
            "doc_id",
            n_words.alias("n_words"),
            n_hit.alias("n_hit"),
            coalesce("exact", array()).alias("items"),
            coalesce(array_except("matched", "exact"), array()).alias("near_items"),
            ((n_hit > 0) & (100 * n_hit >= percent * n_words)).alias("contaminated"),
            col("key_content").alias("content_hash"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Drop the rows flagged by ``measure_contamination``, preserving all input columns."""
    contamination = measure_contamination(
        build_index(docs), benchmark, window_size, percent=percent
    )
    contaminated_keys = (
        contamination.where("contaminated")
        .select(*row_key(col("content_hash")))
        .distinct()
    )
    keyed_docs = docs.select(*row_key(_content_hash()), struct("*").alias("row"))
    return keyed_docs.join(
        materialize_for_join(contaminated_keys), ROW_KEY, "left_anti"
    ).select("row.*")


def _content_hash() -> Column:
    return xxhash64(sanitized_text())


def _words() -> Column:
    return regexp_extract_all(sanitized_text(), lit(_WORD_PATTERN), 0)


def _term_hash(word: Column) -> Column:
    """Hash a word. ``lower`` is faster than ``translate`` but also affects non-ASCII letters."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = octet_length(word) == length(word)
    return xxhash64(when(is_ascii, lower(word)).otherwise(translated))


def _windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each item's sliding windows: ``item_id``, ``terms`` and their hash, ``phrase``."""

    def build_ngrams(terms: Column) -> Column:
        starts = sequence(lit(1), greatest(size(terms) - window_size + 1, lit(1)))
        return transform(starts, lambda start: F.slice(terms, start, window_size))

    windows = explode(let(transform(_words(), _term_hash), build_ngrams))
    return materialize(
        benchmark.select("item_id", windows.alias("terms"))
        .where(size("terms") > 0)
        .withColumn("phrase", xxhash64("terms"))
    )


def _get_phrase_items(windows: DataFrame) -> DataFrame:
    return materialize_for_join(windows.select("phrase", "item_id").distinct())


def _search_phrases(index: DataFrame, windows: DataFrame, slop: int) -> DataFrame:
    """Return the position and displacement of every occurrence of each phrase."""
    terms = materialize_for_join(
        windows.select(explode("terms").alias("term")).distinct()
    )
    postings = index.join(terms, "term", "left_semi")
    phrases = materialize_for_join(_rank_terms_by_rarity(windows, postings))
    anchors = materialize(_intersect_two_rarest(index, phrases, slop))
    expected_terms = (
        anchors.join(phrases, "probe")
        .withColumn("start", col("anchor") - col("ranked")[0]["offset"])
        .select(
            *ROW_KEY,
            "phrase",
            "start",
            size("ranked").alias("length"),
            inline("ranked"),
        )
        .withColumn("expected", col("start") + col("offset"))
        .drop("frequency")
    )
    candidate_keys = materialize_for_join(anchors.select(*ROW_KEY).distinct())
    candidate_postings = postings.join(candidate_keys, ROW_KEY, "left_semi")
    match_keys = [*ROW_KEY, "doc_id", "phrase", "start", "length"]
    return (
        _look_up(expected_terms, candidate_postings, slop)
        .groupBy(*match_keys, "offset")
        .agg(F.min("distance").alias("distance"))
        .groupBy(*match_keys)
        .agg(count("*").alias("terms_found"), F.max("distance").alias("displacement"))
        .where(col("terms_found") == col("length"))
        .drop("terms_found")
    )


def _rank_terms_by_rarity(windows: DataFrame, postings: DataFrame) -> DataFrame:
    """Collect each phrase's terms and offsets into ``ranked``, by ascending corpus frequency.

    Phrases with a term missing from the corpus cannot match and are dropped. Overlapping windows
    often have the same two rarest terms at the same distance; these share one ``probe``.
    """
    frequencies = materialize_for_join(
        postings.groupBy("term").agg(count("*").alias("frequency"))
    )
    rarest = col("ranked")[0]
    second_rarest = coalesce(get("ranked", 1), col("ranked")[0])
    return (
        windows.dropDuplicates(["phrase"])
        .select("phrase", posexplode("terms").alias("offset", "term"))
        .join(frequencies, "term", "left")
        .groupBy("phrase")
        .agg(
            sort_array(collect_list(struct("frequency", "term", "offset"))).alias(
                "ranked"
            )
        )
        .where(rarest["frequency"].isNotNull())
        .withColumns(
            {
                "rarest": rarest["term"],
                "second": second_rarest["term"],
                "gap": second_rarest["offset"] - rarest["offset"],
            }
        )
        .withColumn("probe", xxhash64("rarest", "second", "gap"))
    )


def _intersect_two_rarest(index: DataFrame, phrases: DataFrame, slop: int) -> DataFrame:
    """Find ``anchor`` positions where a probe's rarest term has its second rarest ``gap`` away."""
    probes = materialize_for_join(
        phrases.select("probe", "rarest", "second", "gap").distinct()
    )
    expected_terms = index.join(probes, col("term") == col("rarest")).select(
        *ROW_KEY,
        "probe",
        col("position").alias("anchor"),
        col("second").alias("term"),
        (col("position") + col("gap")).alias("expected"),
    )
    second_postings = index.join(probes, col("term") == col("second"), "left_semi")
    return (
        _look_up(expected_terms, second_postings, slop)
        .select(*ROW_KEY, "probe", "anchor")
        .distinct()
    )


def _look_up(expected_terms: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Join each term to its postings within ``slop`` words of the ``expected`` position."""
    position = col("position")
    buckets = sequence(
        floor((position - slop) / _POSITION_BUCKET_SIZE),
        floor((position + slop) / _POSITION_BUCKET_SIZE),
    )
    join_keys = [*ROW_KEY, "term", "stretch"]

    def bucket_and_deduplicate(df: DataFrame, bucket: Column) -> DataFrame:
        return df.withColumn("stretch", bucket).repartition(*join_keys).distinct()

    return (
        bucket_and_deduplicate(
            expected_terms, floor(col("expected") / _POSITION_BUCKET_SIZE)
        )
        .join(postings.withColumn("stretch", explode(buckets)), join_keys)
        .withColumn("distance", F.abs(position - col("expected")))
        .where(col("distance") <= slop)
    )


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words in each document that are covered by at least one match."""
    end = col("start") + col("length")
    doc_window = Window.partitionBy(*ROW_KEY).orderBy("start")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage = matches.withColumn(
        "added", greatest(end - greatest("start", prev_max_end), lit(0))
    )
    return coverage.groupBy(*ROW_KEY).agg(F.sum("added").alias("hit_words"))
