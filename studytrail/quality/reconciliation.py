"""Reconcile the gold marts of a build against its silver views.

The marts are derived from bronze more directly than the views are, so run this check after
changing either, or to validate a warehouse that was repaired manually.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from studytrail.functions.columns import all_not_null, union_by_name
from studytrail.plans import layers
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY

# Columns that the engagement mart shares with each silver view.
_SHARED_COLUMNS = {
    layers.MESSAGE_SIGNALS: ("is_reached", "first_outbound_ts", "has_any_inbound"),
    layers.VIDEO_SIGNALS: ("video_max_progress", "has_video_completed"),
    layers.ASSESSMENT_SIGNALS: ("quiz_is_completed", "project_is_completed"),
}


def reconcile_engagement(read_model: Callable[[str], DataFrame]) -> DataFrame:
    """Count, per column, the student-activity pairs where the engagement mart differs from silver.

    ``read_model`` returns a model's DataFrame by name. The ``row_count`` check compares how often
    a pair occurs in the mart and in the spine.
    """
    row_count = lit(1).alias("row_count")
    shared_columns = [name for names in _SHARED_COLUMNS.values() for name in names]
    gold = read_model(layers.ENGAGEMENT).select(
        *STUDENT_ACTIVITY_KEY, row_count, *shared_columns
    )
    silver = [read_model(layers.SPINE).select(*STUDENT_ACTIVITY_KEY, row_count)]
    for view, names in _SHARED_COLUMNS.items():
        silver.append(
            read_model(view)
            .where(all_not_null(*STUDENT_ACTIVITY_KEY))
            .select(*STUDENT_ACTIVITY_KEY, *names)
        )
    compared_columns = ["row_count", *shared_columns]
    combined = union_by_name(
        [
            *silver,
            gold.toDF(
                *STUDENT_ACTIVITY_KEY, *(f"gold_{name}" for name in compared_columns)
            ),
        ]
    )
    agg_funcs = {
        name: F.sum if "row_count" in name else F.max
        for name in combined.drop(*STUDENT_ACTIVITY_KEY).columns
    }
    pairs = combined.groupBy(STUDENT_ACTIVITY_KEY).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    # The mart defaults a flag to 0 when silver has no value for it.
    flag_columns = [name for name, dtype in gold.dtypes if dtype == "int"]
    check_results = (
        struct(
            lit(name).alias("check_name"),
            count("*").alias("pairs"),
            count_if(~col(name).eqNullSafe(col(f"gold_{name}"))).alias(
                "differing_pairs"
            ),
        )
        for name in compared_columns
    )
    return (
        pairs.fillna(0, flag_columns)
        .agg(array(*check_results).alias("found"))
        .select(inline("found"))
    )
