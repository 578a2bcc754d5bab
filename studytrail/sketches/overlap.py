"""Find activities with similar student audiences without an all-pairs comparison.

Each activity is summarized by its smallest student id hashes (a bottom-k MinHash sketch), which
are used to estimate Jaccard similarity. Similar audiences must share one of their less frequent
students, so only activities that do are compared (prefix filtering).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    greatest,
    least,
    row_number,
    size,
    sort_array,
    xxhash64,
)

from studytrail.functions.columns import evaluate_once, all_not_null
from studytrail.operators.joins import null_safe_join
from studytrail.session import materialize
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY

# Hashes per sketch; gives similarity estimates a standard error of at most 0.018.
_SKETCH_SIZE = 768


def audience_sketches(spine: DataFrame, min_students: int = 5) -> DataFrame:
    """Return each activity's exact ``students`` count and sorted bottom-k hashes (``tickets``).

    Spark applies the rank limit before the shuffle, so no task receives an entire audience.
    """
    members = spine.where(all_not_null(*STUDENT_ACTIVITY_KEY)).withColumn(
        "ticket", xxhash64("student_id")
    )
    sizes = members.groupBy("activity_id").agg(count("*").alias("students"))
    hash_rank = row_number().over(Window.partitionBy("activity_id").orderBy("ticket"))
    return (
        members.withColumn("place", hash_rank)
        .where(col("place") <= _SKETCH_SIZE)
        .groupBy("activity_id")
        .agg(sort_array(collect_list("ticket")).alias("tickets"))
        .join(sizes.where(col("students") >= min_students), "activity_id")
    )


def find_similar_audiences(spine: DataFrame, similarity: float = 0.25) -> DataFrame:
    """Find activity pairs whose audiences have a Jaccard index of about ``similarity`` or more.

    The reporting cutoff is 75% of ``similarity``, so underestimates rarely cause false negatives.
    """
    spine = materialize(spine.where(all_not_null(*STUDENT_ACTIVITY_KEY)))
    sketches = materialize(audience_sketches(spine))
    pairs = candidate_pairs(spine, sketches, similarity)
    for side in "ab":
        hashes = sketches.select("activity_id", "tickets").toDF(
            f"activity_{side}", side
        )
        pairs = null_safe_join(pairs, hashes, [f"activity_{side}"])
    estimate = evaluate_once(_estimate_jaccard(col("a"), col("b"))).alias(
        "similarity_estimate"
    )
    return pairs.select(
        "activity_a", "activity_b", "students_a", "students_b", estimate
    ).where(col("similarity_estimate") >= 0.75 * similarity)


def candidate_pairs(
    spine: DataFrame, sketches: DataFrame, similarity: float
) -> DataFrame:
    """Return activity pairs that share a probe student and are close enough in size to match."""
    probes = _select_probe_students(
        spine, sketches.select("activity_id", "students"), similarity
    )
    left, right = (
        probes.toDF("student_id", f"activity_{side}", f"students_{side}")
        for side in "ab"
    )
    size_cols = "students_a", "students_b"
    return (
        left.join(right.hint("merge"), "student_id")
        .where(col("activity_a") < col("activity_b"))
        .where(least(*size_cols) >= similarity * greatest(*size_cols))
        .drop("student_id")
        .distinct()
    )


def _select_probe_students(
    spine: DataFrame, sizes: DataFrame, similarity: float
) -> DataFrame:
    """Select the students that each activity uses as join keys to find candidate pairs.

    An account present in every activity would make every pair a candidate. Each activity therefore
    excludes its most frequent students, as long as they are too few to reach ``similarity`` on
    their own. No similar pair is lost: it still joins on its least frequent shared student.
    """
    frequencies = (
        spine.groupBy("student_id").agg(count("*").alias("spread")).where("spread > 1")
    )
    members = materialize(null_safe_join(spine, frequencies, ["student_id"]))
    frequency_window = Window.partitionBy("activity_id").orderBy(desc("spread"))
    cutoffs = (
        null_safe_join(
            members.groupBy("activity_id", "spread").count(), sizes, ["activity_id"]
        )
        .withColumn("as_widespread", F.sum("count").over(frequency_window))
        .where(col("as_widespread") >= similarity * col("students"))
        .groupBy("activity_id", "students")
        .agg(F.max("spread").alias("widest"))
    )
    probes = null_safe_join(members, cutoffs, ["activity_id"]).where("spread <= widest")
    return probes.select("student_id", "activity_id", "students")


def _estimate_jaccard(a: Column, b: Column) -> Column:
    """Estimate Jaccard similarity from the hashes up to the lowest maximum of any full sketch."""
    union = array_union(a, b)
    cutoff_hash = least(get(a, _SKETCH_SIZE - 1), get(b, _SKETCH_SIZE - 1))
    sample_size = coalesce(array_position(sort_array(union), cutoff_hash), size(union))
    return (size(a) + size(b) - size(union)) / sample_size
