"""Jobs that compute approximate metrics from the logs in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studytrail.models.pairs import activity_spine
from studytrail.models.signals import video_rollup
from studytrail.sketches import counts, overlap
from studytrail.sources.schemas import MESSAGES, VIDEO
from studytrail.sources.tables import read_logs, read_table, read_tables
from studytrail.storage.warehouse import Warehouse


def approx_activity_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a sketch of students per activity and week, then roll them up into reach estimates."""
    sketches = counts.build_reach_sketches(read_logs(spark, data_dir))
    return counts.estimate_reach(
        Warehouse(spark, output).replace_table("sketches", "reach", sketches)
    )


def approx_progress_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of students' maximum progress, per video and overall."""
    return counts.progress_quantiles(
        video_rollup(*read_tables(spark, data_dir, MESSAGES, VIDEO))
    )


def approx_heavy_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared or runaway accounts that send 2% or more of a day's player events."""
    return counts.find_heavy_hitters(read_table(spark, data_dir, VIDEO))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activity pairs whose audiences have a Jaccard similarity of about 0.25 or more."""
    return overlap.find_similar_audiences(activity_spine(*read_logs(spark, data_dir)))
