"""Video reports: viewer drop-off, rewind hotspots and playback coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
)

from studytrail.functions.columns import all_not_null
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY

_PROGRESS_BIN_WIDTH = 10

# Coverage uses one bit per percent, split into two 50-bit masks so that each fits in a bigint.
_HALFWAY_PERCENT = 50


def dropoff_curve(rollup: DataFrame) -> DataFrame:
    """Compute the share of each video's viewers who reach each 10% progress milestone."""
    milestones = (
        struct(
            lit(milestone).alias("mark"),
            count("*").alias("viewers"),
            count_if(col("video_max_progress") >= milestone).alias("viewers_at_mark"),
        )
        for milestone in range(_PROGRESS_BIN_WIDTH, 101, _PROGRESS_BIN_WIDTH)
    )
    return (
        rollup.where(all_not_null("activity_id", "video_max_progress"))
        .groupBy("activity_id")
        .agg(array(*milestones).alias("marks"))
        .select("activity_id", inline("marks"))
        .withColumn("share", col("viewers_at_mark") / col("viewers"))
    )


def rewind_spots(sessions: DataFrame) -> DataFrame:
    """Rank each video's 10% progress bins by the number of students who rewind to them.

    Explicit restart events from the player don't count as rewinds.
    """
    progress = col("progress_percent")
    previous = col("previous_progress")
    is_rewind = (
        (col("event_type") == "video_progress")
        & (progress >= 0)
        & (progress < 100)
        & (progress < previous)
    )
    bin_start = (
        floor(floor(progress) / _PROGRESS_BIN_WIDTH) * _PROGRESS_BIN_WIDTH
    ).cast("int")
    rank_window = Window.partitionBy("activity_id").orderBy(desc("students"), "band")
    return (
        sessions.where(all_not_null("activity_id") & is_rewind)
        .groupBy("activity_id", bin_start.alias("band"))
        .agg(
            count("*").alias("rewinds"),
            count_distinct("student_id").alias("students"),
            avg(previous - progress).alias("mean_jump"),
        )
        .withColumn("band_rank", row_number().over(rank_window))
    )


def watched_coverage(
    sessions: DataFrame, skip_threshold: float = 35.0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the percentage of the video played per student and activity, across all sessions.

    The interval between two events counts as played unless progress jumps by more than
    ``skip_threshold`` points. ``is_skimmed`` flags students who reach the watched-through threshold
    only because of such skips or gaps. Intervals are encoded as bitmasks with one bit per percent,
    so a ``bit_or`` aggregate computes their union.
    """
    progress = col("progress_percent")
    previous = col("previous_progress")
    is_forward = (previous >= 0) & (previous < progress) & (progress <= 100)
    is_skip = progress - previous > skip_threshold

    def count_played_bits(offset: int) -> Column:
        def mask_below(position: Column) -> Column:
            width = least(
                greatest(ceil(position - 0.5) - offset, lit(0)), lit(_HALFWAY_PERCENT)
            )
            return (
                call_function("shiftleft", lit(1).cast("bigint"), width.cast("int")) - 1
            )

        interval_mask = when(
            is_forward & ~is_skip, mask_below(progress) - mask_below(previous)
        )
        return bit_count(bit_or(interval_mask.otherwise(0)))

    percent_played = count_played_bits(0) + count_played_bits(_HALFWAY_PERCENT)
    min_percent = rules.watched_through
    return (
        sessions.where(all_not_null("activity_id", "progress_percent"))
        .groupBy(STUDENT_ACTIVITY_KEY)
        .agg(
            F.max(progress).alias("video_max_progress"),
            percent_played.alias("percent_played"),
            count_if(is_forward & is_skip).alias("skips"),
            ((F.max(progress) >= min_percent) & (percent_played < min_percent)).alias(
                "is_skimmed"
            ),
        )
    )
