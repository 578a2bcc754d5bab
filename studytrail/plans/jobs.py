"""Jobs that build all or part of the warehouse from the tables in a data directory."""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, col

from studytrail.functions.columns import union_by_name
from studytrail.models.marts import activity_engagement, compare_funnels, funnel_counts
from studytrail.models.pairs import activity_spine
from studytrail.plans import layers
from studytrail.plans.build import build, build_from_csv, build_marts
from studytrail.plans.layers import (
    ENGAGEMENT,
    FUNNEL,
    all_models,
    bronze_models,
    bronze_name,
)
from studytrail.quality.checks import profile_columns, run_check_on_tables
from studytrail.quality.quarantine import split_logs
from studytrail.quality.reconciliation import reconcile_engagement
from studytrail.quality.repairs import repair_student_ids
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import materialize, scratch_folder
from studytrail.sources.csv_exports import unpack_files
from studytrail.sources.schemas import (
    ASSESSMENTS,
    LANDING_FILES,
    LOGS,
    MESSAGES,
    ROSTER,
    VIDEO,
)
from studytrail.sources.tables import (
    Logs,
    read_logs,
    read_roster,
    read_sources,
    read_table,
    read_with_all_columns,
    size_tasks_by_tables,
)
from studytrail.storage.warehouse import Warehouse

# The type that quiz prompts had before they were renamed.
_LEGACY_PROMPT_TYPE = "quiz_start"

# Funnel counts that depend on activity windows, mapped to their aliases in a funnel comparison.
_WINDOW_DEPENDENT_COUNTS = {
    "students_watched_video": "watched",
    "students_quiz_completed": "quiz_completed",
    "students_project_submitted": "project_submitted",
}


def bronze_crm_students(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh only the bronze roster table and return it."""
    return _copy_to_bronze(spark, data_dir, output, ROSTER)


def bronze_bq_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh only the bronze messages table and return it."""
    return _copy_to_bronze(spark, data_dir, output, MESSAGES)


def bronze_bq_video_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh only the bronze video events table and return it."""
    return _copy_to_bronze(spark, data_dir, output, VIDEO)


def bronze_bq_assessment_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh only the bronze table of quiz and project events and return it."""
    return _copy_to_bronze(spark, data_dir, output, ASSESSMENTS)


def bronze_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy the four sources to bronze unchanged and profile every bronze column."""
    run = build(
        Warehouse(spark, output), read_sources(spark, data_dir), bronze_models()
    ).checked()
    return run_check_on_tables(
        profile_columns, {name: run.read(name) for name in run.models}
    )


@size_tasks_by_tables(*LOGS)
def build_all_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh all bronze, silver and gold models and list them with their row counts."""
    run = build(Warehouse(spark, output), read_sources(spark, data_dir)).checked()
    return run.inventory().drop("status")


@size_tasks_by_tables(*LOGS)
def build_selected_models(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run three partial build scenarios and report every model's status and row count after each.

    The first builds one mart and its upstream dependencies. The second filters pairs with a null
    id out of the spine and rebuilds its downstream models. In the third, a silver view fails,
    which must cause the gold models to be skipped.
    """
    warehouse = Warehouse(spark, output)
    sources = read_sources(spark, data_dir)

    def non_null_spine_sql(*logs: str) -> str:
        has_ids = "student_id IS NOT NULL AND activity_id IS NOT NULL"
        return f"SELECT * FROM {activity_spine.sql(*logs)} WHERE {has_ids}"

    def invalid_column_sql(video: str, *_: str, **__: object) -> str:
        return f"SELECT no_such_column FROM {video}"

    def run_build(
        number: int, models: list[layers.Model], name: str, **scope: bool
    ) -> DataFrame:
        run = build(
            warehouse, sources, models, selected=layers.select(models, [name], **scope)
        )
        return run.inventory().selectExpr(
            f"{number} AS run_number", "model", "status", "row_count"
        )

    modified_models = layers.override_model(
        all_models(), layers.SPINE, non_null_spine_sql
    )
    broken_models = layers.override_model(
        modified_models, layers.VIDEO_EVENTS, invalid_column_sql
    )
    return union_by_name(
        [
            run_build(1, all_models(), layers.CUMULATIVE, upstream=True),
            run_build(2, modified_models, layers.SPINE, downstream=True),
            run_build(3, broken_models, layers.WINDOWS, downstream=True),
        ]
    )


@size_tasks_by_tables(*LOGS)
def mart_reconciliation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh all models and count the pairs that differ between the engagement mart and silver."""
    run = build(Warehouse(spark, output), read_sources(spark, data_dir)).checked()
    return materialize(reconcile_engagement(run.read))


@size_tasks_by_tables(*LOGS)
def build_resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    stop_in: str = ENGAGEMENT,
) -> DataFrame:
    """Simulate a failure while writing the ``stop_in`` model, then resume the refresh.

    Returns the funnel, which must match that of an uninterrupted run.
    """
    warehouse = Warehouse(spark, output)
    sources = read_sources(spark, data_dir)
    build(
        warehouse,
        sources,
        layers.override_model(all_models(), stop_in, _failing_transform),
    )
    return build(Warehouse(spark, warehouse.location), sources).checked().read(FUNNEL)


@size_tasks_by_tables(LANDING_FILES)
def csv_to_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build all layers from the archived CSV exports and return the engagement mart."""
    exports_dir = scratch_folder(spark, "exports")
    unpack_files(read_table(spark, data_dir, LANDING_FILES), exports_dir)
    return (
        build_from_csv(Warehouse(spark, output), exports_dir).checked().read(ENGAGEMENT)
    )


@size_tasks_by_tables(*LOGS)
def validated_marts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid log rows, build the marts from the valid rows, and return the funnel."""
    warehouse = Warehouse(spark, output)
    roster = read_roster(spark, data_dir)
    valid_logs, _ = split_logs(warehouse, read_logs(spark, data_dir), roster)
    return _build_funnel(warehouse, valid_logs, roster)


@size_tasks_by_tables(*LOGS)
def legacy_prompt_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the marts in ``gold_backfill``, including the legacy quiz prompt type.

    Returns the activities whose funnel would change, with the counts before and after.
    """
    logs = read_logs(spark, data_dir)
    rules = dataclasses.replace(
        DEFAULT_RULES, prompt_types=(*DEFAULT_RULES.prompt_types, _LEGACY_PROMPT_TYPE)
    )
    warehouse = Warehouse(spark, output, {"gold": "gold_backfill"})
    new_df = _build_funnel(warehouse, logs, read_roster(spark, data_dir), rules)
    old_df = funnel_counts(activity_engagement(logs))
    return materialize(compare_funnels(old_df, new_df, _WINDOW_DEPENDENT_COUNTS))


@size_tasks_by_tables(*LOGS)
def student_id_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the marts in ``gold_repaired`` with misspelled student ids corrected.

    Returns the activities whose funnel would change, with the counts before and after.
    """
    logs = read_logs(spark, data_dir)
    roster = read_roster(spark, data_dir)
    warehouse = Warehouse(spark, output, {"gold": "gold_repaired"})
    new_df = _build_funnel(warehouse, repair_student_ids(logs, roster), roster)
    aliases = {"students_reached": "reached", **_WINDOW_DEPENDENT_COUNTS}
    return materialize(
        compare_funnels(funnel_counts(activity_engagement(logs)), new_df, aliases)
    )


def _build_funnel(
    warehouse: Warehouse, logs: Logs, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    return (
        build_marts(warehouse, {ROSTER: roster, **logs.by_name()}, rules)
        .checked()
        .read(FUNNEL)
    )


def _copy_to_bronze(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    source_df = read_with_all_columns(spark, data_dir, name)
    return Warehouse(spark, output).replace_table(
        "bronze", bronze_name(name), source_df
    )


def _failing_transform(df: DataFrame, *_: DataFrame) -> DataFrame:
    """Return a DataFrame that fails partway through its write, regardless of the inputs."""
    assertion = assert_true(col("id") == 0, "stopped to rehearse recovery")
    return df.sparkSession.range(2, numPartitions=2).where(assertion.isNull())
