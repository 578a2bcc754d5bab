"""A suppression list of erased students, which prevents later loads from reintroducing them.

The list stores a hash of each student id rather than the id itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, lit, nullif, sha2

from studytrail.functions.columns import all_not_null, normalize_student_id
from studytrail.operators.lookups import BROADCAST_BYTES
from studytrail.storage.table import VersionedTable
from studytrail.storage.warehouse import Warehouse

# Hashes barely compress, so a small multiple of their size on disk bounds their size in memory.
_MEMORY_PER_STORED_BYTE = 4


def id_digest() -> Column:
    """Return the SHA-256 of the normalized ``student_id``, or null if the id is null or blank."""
    return sha2(nullif(normalize_student_id(), lit("")), 256)


def add_to_erased(warehouse: Warehouse, requests_df: DataFrame) -> None:
    """Add the hashed ``student_id`` of each erasure request to the suppression list."""
    table = _erased_table(warehouse)
    digests_df = requests_df.select(id_digest().alias("id_digest")).where(
        all_not_null("id_digest")
    )
    table.replace(
        (digests_df.union(table.read()) if table.exists() else digests_df).distinct()
    )


def exclude_erased(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Filter out rows that belong to erased students."""
    return (
        _join_erased(warehouse, df, "left_anti")
        if _erased_table(warehouse).exists()
        else df
    )


def register_erasure_filter(warehouse: Warehouse, *tables: VersionedTable) -> None:
    """Filter every write to ``tables`` against the suppression list as of write time."""
    for table in tables:
        table.admit = lambda df: exclude_erased(warehouse, df)


def with_erased_digest(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add an ``id_digest`` column that is set for erased students and null otherwise."""
    return _join_erased(warehouse, df, "left")


def _join_erased(warehouse: Warehouse, df: DataFrame, how: str) -> DataFrame:
    table = _erased_table(warehouse)
    can_broadcast = table.size() * _MEMORY_PER_STORED_BYTE <= BROADCAST_BYTES
    erased_df = broadcast(table.read()) if can_broadcast else table.read()
    return df.join(erased_df, id_digest() == erased_df["id_digest"], how)


def _erased_table(warehouse: Warehouse) -> VersionedTable:
    return warehouse.table("privacy", "erased_students")
