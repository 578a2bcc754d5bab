"""Interval join that matches each student's events to the time intervals containing them."""

from __future__ import annotations

from collections.abc import Sequence

from studytrail.functions.sql import hash_prefixed_keys, sql_transform
from studytrail.operators.skew import Slicing, auto_slicing

# Output filter for each join type.
_JOIN_FILTERS = {
    "inner": "_event IS NOT NULL AND _span IS NOT NULL",
    "left": "_event IS NOT NULL",
    "right": "_span IS NOT NULL",
    "full": "true",
}


@auto_slicing
@sql_transform
def join_intervals(
    events: str,
    intervals: str,
    *,
    time: str,
    start: str,
    end: str,
    how: str = "inner",
    within: Sequence[str] = (),
    with_lane: bool = False,
    slicing: Slicing,
) -> str:
    """Join each event to its student's interval with ``start <= time < end``.

    A student's intervals must not overlap. ``how`` is ``inner``, ``left`` to keep every event,
    ``right`` to add at least one row without an event for every interval, or ``full`` for both.
    ``within`` lists additional join keys, which must exist on both sides.

    This is an as-of join: events and intervals are sorted together and the latest interval is
    forward-filled, so cost scales with the sum of the input sizes rather than their product.
    To handle skew, time slices are assigned round-robin to a fixed number of lanes (salt buckets)
    and each interval is replicated to the lanes it overlaps. An interval is copied at most once
    per lane, even if a bad timestamp makes it extremely long.
    ``with_lane`` adds each row's ``_lane``; grouping by it and the student needs no extra shuffle.
    """
    extra_keys = extra_output_cols = "".join(f", {column}" for column in within)
    if slicing.is_needed:
        extra_keys += ", _lane"
        events = f"(SELECT *, {slicing.slice_sql(time)} % {slicing.lanes} AS _lane FROM {events})"
        intervals = f"({_replicate_to_lanes(intervals, start, end, slicing)})"
    payload = f"struct(* EXCEPT (student_id{extra_keys}))"
    # The alias is required for the union to detect that both sides are partitioned by student.
    combined = f"""(
        SELECT student_id AS _student{extra_keys}, {time} AS _time, {payload} AS _event, NULL AS _span
        FROM {events}
        UNION ALL
        SELECT student_id{extra_keys}, {start}, NULL, {payload} FROM {intervals})"""
    partition_keys = f"_student{extra_keys}"
    if slicing.is_needed:
        combined = f"(SELECT /*+ REPARTITION({partition_keys}) */ * FROM {combined})"
        partition_keys = hash_prefixed_keys(partition_keys)
    if with_lane:
        extra_output_cols += ", _lane" if slicing.is_needed else ", 0 AS _lane"
    return f"""
        SELECT _student AS student_id, _event.*, _span.*{extra_output_cols}
        FROM (
            SELECT _student{extra_keys}, _event,
                CASE
                    WHEN _event IS NULL THEN _span
                    WHEN _student IS NOT NULL AND _time < _latest.{end} THEN _latest
                END AS _span
            FROM (
                SELECT *, last(if(_time < _span.{end}, _span, NULL)) IGNORE NULLS OVER (
                    PARTITION BY {partition_keys}
                    ORDER BY _time, _span IS NULL ROWS UNBOUNDED PRECEDING
                ) AS _latest
                FROM {combined}
            )
        )
        WHERE {_JOIN_FILTERS[how]}"""


def _replicate_to_lanes(intervals: str, start: str, end: str, slicing: Slicing) -> str:
    last_slice = f"least({slicing.slice_sql(end)}, _first + {slicing.lanes - 1})"
    can_match = f"student_id IS NOT NULL AND {start} < {end}"
    return f"""
        SELECT * EXCEPT (_first, _last, _slice), _slice % {slicing.lanes} AS _lane
        FROM (
            SELECT *, explode(sequence(_first, _last)) AS _slice
            FROM (
                SELECT *, if({can_match}, {last_slice}, _first) AS _last
                FROM (SELECT *, {slicing.slice_sql(start)} AS _first FROM {intervals})
            )
        )"""
