"""Detect changes to published engagement metrics caused by late-arriving log rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, struct, when

from studytrail.functions.columns import first_match, all_not_null
from studytrail.models.marts import activity_engagement
from studytrail.operators.joins import null_safe_join
from studytrail.operators.lookups import materialize_lookup
from studytrail.operators.skew import infer_slicing
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import materialize
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs


def find_restatements(
    logs: Logs, published_at: Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return mart rows added or changed by events dated up to ``published_at`` but loaded later.

    An event affects only its own student, so only students with late events are recomputed.
    """
    was_loaded = col("loaded_at") <= published_at
    late_df = materialize(
        logs.where(~was_loaded)
        .with_times()
        .stacked()
        .where(col("happened_at") <= published_at)
        .drop("happened_at", "payload")
    )
    published_df = logs.where(was_loaded).stacked().drop("payload")
    affected_students_df = materialize_lookup(late_df.select("student_id").distinct())
    baseline_df = materialize(
        null_safe_join(published_df, affected_students_df, ["student_id"], "left_semi")
    )
    slicing = infer_slicing(baseline_df, late_df)
    old_df = activity_engagement(Logs.from_stacked(baseline_df), rules, slicing=slicing)
    new_df = activity_engagement(
        Logs.from_stacked(baseline_df.unionByName(late_df)), rules, slicing=slicing
    )

    value_columns = sorted(set(new_df.columns) - set(STUDENT_ACTIVITY_KEY))
    joined_df = null_safe_join(
        new_df,
        old_df.select(*STUDENT_ACTIVITY_KEY, struct(*value_columns).alias("old")),
        STUDENT_ACTIVITY_KEY,
        "left",
    )
    changed_columns = concat_ws(
        ",",
        *(
            when(~col(name).eqNullSafe(col(f"old.{name}")), name)
            for name in value_columns
        ),
    )
    change_kind = first_match(
        {"added": col("old").isNull(), "changed": changed_columns != ""}
    )
    return joined_df.select(
        *STUDENT_ACTIVITY_KEY,
        change_kind.alias("change_kind"),
        when(all_not_null("old"), changed_columns).alias("changed_columns"),
    ).where(all_not_null("change_kind"))
