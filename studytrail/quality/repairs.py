"""Repair malformed student IDs.

The models treat a padded or lowercase ID as a separate student. That student has no attribution
windows, so their events are dropped and their messages inflate reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, trim, upper

from studytrail.functions.columns import all_not_null, union_by_name
from studytrail.operators.lookups import (
    BROADCAST_BYTES,
    estimate_broadcast_size,
    materialize_lookup,
)
from studytrail.quality.checks import find_orphan_students, with_roster_matches
from studytrail.session import materialize_and_measure
from studytrail.sources.tables import Logs


def repair_student_ids(
    logs: Logs, roster: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> Logs:
    """Replace each orphan ID in the logs with the matching roster ID, if there is exactly one."""
    roster_matches = with_roster_matches(
        find_orphan_students(logs.stacked(), roster), roster
    )
    id_mapping = roster_matches.where(all_not_null("roster_id")).select(
        "student_id", "roster_id"
    )
    id_mapping, metrics = materialize_and_measure(
        id_mapping, bytes=estimate_broadcast_size(id_mapping)
    )
    lookups = [(lit(True), broadcast(id_mapping))]
    if metrics["bytes"] > broadcast_bytes:
        # Normalized IDs cover most rows but few repairs, so split the join to shuffle only the rest.
        is_normalized = col("student_id").eqNullSafe(upper(trim("student_id")))
        conditions = (is_normalized, ~is_normalized)
        lookups = [
            (
                condition,
                materialize_lookup(id_mapping.where(condition), broadcast_bytes),
            )
            for condition in conditions
        ]

    def repair_log(log: DataFrame) -> DataFrame:
        rows = union_by_name(
            log.where(condition).join(lookup, "student_id", "left")
            for condition, lookup in lookups
        )
        repaired_id = coalesce("roster_id", "student_id")
        return rows.withColumn("student_id", repaired_id).drop("roster_id")

    return Logs(*map(repair_log, logs))
