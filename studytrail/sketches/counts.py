"""Approximate reach, progress quantiles and heavy hitters using Spark's mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    nanvl,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from studytrail.functions.columns import first_match, all_not_null
from studytrail.functions.times import week_start
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs

# A reach sketch retains the 2**13 smallest student hashes, for a standard error of about 1.1%.
_LOG_SKETCH_SIZE = 13

_QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000


def build_reach_sketches(logs: Logs) -> DataFrame:
    """Compute a row count and a theta sketch of students for each activity and load week.

    Unlike a HyperLogLog estimate, a theta sketch depends only on the set of students, never on
    the order or number of their rows.
    """
    return (
        logs.stacked()
        .where(all_not_null(*STUDENT_ACTIVITY_KEY))
        .groupBy("activity_id", week_start("loaded_at").alias("load_week"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(xxhash64("student_id"), _LOG_SKETCH_SIZE).alias(
                "students"
            ),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students per activity and week, per activity, per week and overall.

    Merges the sketches produced by ``build_reach_sketches``.
    """
    levels = {
        "activity_week": all_not_null("activity_id", "load_week"),
        "activity": all_not_null("activity_id"),
        "week": all_not_null("load_week"),
    }
    student_count = theta_sketch_estimate(theta_union_agg("students", _LOG_SKETCH_SIZE))
    return (
        sketches.cube("activity_id", "load_week")
        .agg(
            F.sum("row_count").alias("row_count"),
            student_count.alias("students_estimate"),
        )
        .select(first_match(levels, otherwise="total").alias("level"), "*")
    )


def progress_quantiles(video_rollup: DataFrame) -> DataFrame:
    """Estimate quantiles of viewers' max progress per video; a null activity is the overall row."""
    progress = col("video_max_progress")
    infinity = lit(math.inf)

    # The sketch can't order NaN, so use infinity as a sentinel.
    estimates = percentile_approx(
        nanvl(progress, infinity), list(_QUANTILES.values()), _RANK_ACCURACY
    )

    def restore_nan(estimate: Column) -> Column:
        return when(estimate == infinity, F.max(progress)).otherwise(estimate)

    return (
        video_rollup.where(all_not_null("activity_id", "video_max_progress"))
        .rollup("activity_id")
        .agg(
            count("*").alias("viewers"),
            *(
                restore_nan(estimates[index]).alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Find accounts that sent at least ``min_share`` of the rows loaded on a given day.

    Accounts below half that share are never reported. The frequent-items sketch is deterministic:
    with this many counters, the estimation error is less than a tenth of ``min_share``.
    """
    report_threshold = 0.75 * min_share
    top_k_sql = f"approx_top_k(student_id, {math.ceil(2 / min_share)}, {math.ceil(40 / min_share)})"
    return (
        events.where(all_not_null("student_id"))
        .groupBy(col("loaded_at").cast("date").alias("load_date"))
        .agg(count("*").alias("day_rows"), expr(top_k_sql).alias("busiest"))
        .select("*", inline("busiest").alias("student_id", "rows_estimate"))
        .where(col("rows_estimate") >= report_threshold * col("day_rows"))
        .select("load_date", "student_id", "day_rows", "rows_estimate")
    )
