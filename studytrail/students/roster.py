"""Roster deduplication, upserts, change history, household clustering and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from studytrail.functions.columns import all_not_null, union_by_name
from studytrail.functions.times import min_time_bound
from studytrail.operators.components import connected_components
from studytrail.operators.joins import null_safe_join
from studytrail.operators.neighbours import with_neighbour, with_row_number
from studytrail.operators.ranking import with_running_total
from studytrail.operators.skew import Slicing, auto_slicing
from studytrail.privacy.erased import register_erasure_filter
from studytrail.storage.table import Result, VersionedTable
from studytrail.storage.warehouse import Warehouse

CURRENT_ROSTER = "current_roster"
ATTRIBUTES = ("school_id", "grade", "city", "parent_phone", "gender")


def deduplicate_roster(roster: DataFrame) -> DataFrame:
    """Keep the first row per student ID, ordered by ``ATTRIBUTES`` with nulls last."""
    sort_keys = (key for name in ATTRIBUTES for key in (col(name).isNull(), col(name)))
    return (
        roster.where(all_not_null("student_id"))
        .groupBy("student_id")
        .agg(F.min(struct(*sort_keys)).alias("first"))
        .select("student_id", *(f"first.{name}" for name in ATTRIBUTES))
    )


def _get_latest_updates(updates: DataFrame, *group_columns: str) -> DataFrame:
    """Return the latest update per group by ``updated_at``; the highest ``update_id`` wins ties."""
    metadata_columns = [
        name
        for name in ("updated_at", "update_id", "is_deleted")
        if name not in group_columns
    ]
    return (
        updates.where(all_not_null("student_id"))
        .groupBy(*group_columns)
        .agg(F.max(struct(*metadata_columns, *ATTRIBUTES)).alias("last"))
        .select(*group_columns, "last.*")
    )


class CurrentRoster:
    """A roster table that merges batches of updates idempotently and in any order.

    Deleted students are kept as tombstones without personal data, so a stale update that arrives
    late cannot restore them.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, key=["student_id"])
        self.result = Result(self._table, ["update_id", "is_deleted"], "NOT is_deleted")

    def reset(self, roster: DataFrame) -> None:
        """Overwrite the table with a base roster."""
        metadata_defaults = {
            "updated_at": lit(None).cast("timestamp_ntz"),
            "update_id": lit(None).cast("bigint"),
            "is_deleted": lit(False),
        }
        self._table.replace(deduplicate_roster(roster).withColumns(metadata_defaults))

    def merge(self, updates: DataFrame) -> None:
        """Apply the inserts, updates and deletes that are newer than the stored rows."""
        version = struct("updated_at", "update_id")
        stored = self._table.read_keys_of(updates, ["student_id"])
        stored = stored.select("student_id", version.alias("stored_version"))
        newer_updates = (
            _get_latest_updates(updates, "student_id")
            .join(stored, "student_id", "left")
            .where(col("stored_version").isNull() | (version > col("stored_version")))
            .drop("stored_version")
        )
        masked_attributes = {
            name: when(~col("is_deleted"), col(name)) for name in ATTRIBUTES
        }
        self._table.upsert(newer_updates.withColumns(masked_attributes))

    def read(self) -> DataFrame:
        """Return the current roster. ``updated_at`` is null for rows that were never updated."""
        return self.result.read()


def open_current_roster(warehouse: Warehouse) -> CurrentRoster:
    """Open the warehouse's current roster and publish it to SQL as ``roster.current_roster``."""
    current_roster = CurrentRoster(
        warehouse.spark, warehouse.path("roster", CURRENT_ROSTER)
    )
    register_erasure_filter(warehouse, current_roster.result.table)
    warehouse.keep_published("roster", CURRENT_ROSTER, current_roster.result)
    return current_roster


@auto_slicing
def build_validity_periods(
    roster: DataFrame, updates: DataFrame, *, slicing: Slicing
) -> DataFrame:
    """Return every version of each student's row, valid over ``[valid_from, valid_to)``.

    No-op updates are ignored. A deletion closes the current period without opening a new one.
    """
    states = union_by_name(
        [
            deduplicate_roster(roster).withColumn("is_deleted", lit(False)),
            _get_latest_updates(updates, "student_id", "updated_at"),
        ]
    ).select(
        "student_id",
        "updated_at",
        coalesce("updated_at", min_time_bound()).alias("since"),
        all_not_null("updated_at").alias("is_update"),
        when(~col("is_deleted"), struct(*ATTRIBUTES)).alias("state"),
    )
    window_options = {"time": "since", "ties": ["is_update"], "slicing": slicing}
    with_previous = with_neighbour(
        states, **window_options, value="state", alias="before", backwards=True
    )
    changes = with_previous.where(~col("state").eqNullSafe(col("before"))).drop(
        "before"
    )
    return (
        with_neighbour(changes, **window_options, value="updated_at", alias="valid_to")
        .where(all_not_null("state"))
        .select(
            "student_id", "state.*", col("updated_at").alias("valid_from"), "valid_to"
        )
    )


@auto_slicing
def build_history(
    roster: DataFrame, updates: DataFrame, *, slicing: Slicing
) -> DataFrame:
    """Build the SCD Type 2 roster history, with version numbers and an ``is_current`` flag."""
    periods = build_validity_periods(roster, updates, slicing=slicing)
    return with_row_number(periods, ["valid_from"], "version", slicing=slicing).select(
        "student_id",
        "version",
        *ATTRIBUTES,
        "valid_from",
        "valid_to",
        col("valid_to").isNull().alias("is_current"),
    )


def cluster_households(
    roster: DataFrame, updates: DataFrame, max_students_per_phone: int = 10
) -> DataFrame:
    """Cluster students connected by current or past parent phone numbers into households.

    Numbers shared by more than ``max_students_per_phone`` students are treated as office numbers
    and ignored. Each student is linked only to the lowest student ID with the same number, which
    gives the same connected components as linking every pair.
    """
    student_phones = (
        union_by_name([roster, updates])
        .where(all_not_null("student_id"))
        .select(
            "student_id", regexp_replace("parent_phone", "[^0-9]", "").alias("phone")
        )
    )
    nonempty_phones = student_phones.where(col("phone") != "").distinct()
    family_phones = (
        nonempty_phones.groupBy("phone")
        .agg(count("*").alias("holders"), F.min("student_id").alias("first_holder"))
        .where(col("holders").between(2, max_students_per_phone))
    )
    edges = null_safe_join(nonempty_phones, family_phones, ["phone"]).select(
        "student_id", "first_holder"
    )
    components = connected_components(edges).toDF("student_id", "household_id")
    household_sizes = components.groupBy("household_id").count()
    return (
        student_phones.select("student_id")
        .distinct()
        .join(
            null_safe_join(components, household_sizes, ["household_id"]),
            "student_id",
            "left",
        )
        .select(
            "student_id",
            coalesce("household_id", "student_id").alias("household_id"),
            coalesce("count", lit(1)).alias("household_size"),
        )
    )


def stratified_sample(
    roster: DataFrame, seed: int, downsample_factor: int = 10
) -> DataFrame:
    """Sample one in ``downsample_factor`` students, rounded up, from each school and grade.

    Students are ordered by a hash of their ID and the seed, so the sample is reproducible
    regardless of input order. ``weight`` is the number of students each sampled row represents.
    """
    students = deduplicate_roster(roster).select(
        "student_id",
        "school_id",
        "grade",
        xxhash64(lit(seed), "student_id").alias("ticket"),
    )
    ranked = with_running_total(
        students, ["school_id", "grade"], ["ticket", "student_id"]
    )
    stratum_size = col("group_total")
    sample_size = ceil(stratum_size / downsample_factor)
    return ranked.where(col("running_total") <= sample_size).select(
        "student_id",
        "school_id",
        "grade",
        stratum_size.alias("stratum_size"),
        (stratum_size / sample_size).alias("weight"),
    )
