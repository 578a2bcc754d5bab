"""Find groups of near-duplicate texts within a host using only built-in Spark functions.

Texts that share most of their shingles also share runs of their smallest shingle hashes. Each run
is hashed into a band, and a text is compared exactly with the shortest text in each of its bands.
The number of comparisons therefore grows linearly with group size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from studytrail.llm.frames import ROW_KEY, materialize_for_join, let
from studytrail.operators.components import connected_components
from studytrail.session import materialize

_SHINGLE_WORDS = 5
_NUM_MIN_HASHES = 24
_HASHES_PER_BAND = 3


def compute_sketch(words: Column) -> Column:
    """Return a struct of a text's distinct shingle count (``size``) and band hashes (``marks``)."""

    def build_sketch(hashes: Column) -> Column:
        band_hashes = _ngram_hashes(
            F.slice(sort_array(hashes), 1, _NUM_MIN_HASHES), _HASHES_PER_BAND
        )
        return struct(size(hashes).alias("size"), band_hashes.alias("marks"))

    return let(_shingles(words), build_sketch)


def find_near_duplicate_groups(
    sketches: DataFrame,
    texts: DataFrame,
    words: Column,
    min_similarity: float,
    min_group_size: int,
) -> DataFrame:
    """Return ``key_content`` and ``group`` for texts in groups of at least ``min_group_size``.

    ``sketches`` has one row per text with ``ROW_KEY``, ``host`` and ``sketch``. ``texts`` has
    ``ROW_KEY`` and the columns that ``words`` references. Groups are connected components, with an
    edge between two texts if their shingles' Jaccard similarity is at least ``min_similarity``.
    """
    candidate_pairs = materialize(_pairs(sketches, min_similarity))
    candidate_keys = candidate_pairs.select(inline(array("ours", "theirs"))).distinct()
    shingles = materialize(
        texts.join(materialize_for_join(candidate_keys), ROW_KEY, "left_semi")
        .select(struct(*ROW_KEY).alias("key"), _shingles(words).alias("shingles"))
        .dropDuplicates(["key"])
    )
    intersection_size = size(array_intersect("our_shingles", "their_shingles"))
    total_size = size("our_shingles") + size("their_shingles")
    edges = materialize(
        candidate_pairs.join(shingles.toDF("theirs", "their_shingles"), "theirs")
        .join(shingles.toDF("ours", "our_shingles"), "ours")
        .where(
            let(intersection_size, lambda overlap: overlap / (total_size - overlap))
            >= min_similarity
        )
        .select(
            col("ours.key_content").alias("one"),
            col("theirs.key_content").alias("other"),
        )
    )
    components = connected_components(edges)
    large_components = (
        components.groupBy("component").count().where(col("count") >= min_group_size)
    )
    return components.join(materialize_for_join(large_components), "component").select(
        col("node").alias("key_content"), col("component").alias("group")
    )


def _pairs(sketches: DataFrame, min_similarity: float) -> DataFrame:
    """Pair each text with the shortest text in each of its bands, pruning by size ratio."""
    bands = sketches.select(
        struct(*ROW_KEY).alias("ours"), "host", "sketch.size", explode("sketch.marks")
    ).select("ours", "size", xxhash64("host", "col").alias("mark"))
    shortest_per_band = (
        bands.groupBy("mark")
        .agg(F.min(struct("size", "ours")).alias("shortest"), count("*").alias("texts"))
        .where(col("texts") > 1)
    )
    return (
        bands.join(materialize_for_join(shortest_per_band.drop("texts")), "mark")
        .where(col("shortest.size") / col("size") >= min_similarity)
        .select("ours", col("shortest.ours").alias("theirs"))
        .where(col("ours") != col("theirs"))
        .distinct()
    )


def _shingles(words: Column) -> Column:
    hashes = transform(words, lambda word: xxhash64(lower(word)))
    return array_distinct(_ngram_hashes(hashes, _SHINGLE_WORDS))


def _ngram_hashes(values: Column, window_size: int) -> Column:
    """Hash each sliding window of ``window_size`` values. A shorter array yields one hash."""

    def hash_windows(elements: Column) -> Column:
        starts = sequence(lit(0), greatest(size(elements) - window_size, lit(0)))
        return transform(
            starts,
            lambda start: xxhash64(
                *(get(elements, start + i) for i in range(window_size))
            ),
        )

    return let(values, hash_windows)
