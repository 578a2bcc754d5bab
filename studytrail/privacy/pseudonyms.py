"""Pseudonymization and k-anonymity for student-level metrics shared with external evaluators."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, sha2, struct, unhex, when

from studytrail.operators.joins import null_safe_join
from studytrail.session import materialize
from studytrail.students.roster import deduplicate_roster

_QUASI_IDENTIFIERS = ("city", "grade", "gender")
_MASKING_ORDER = ("gender", "city", "grade")

# The block size of SHA-256, and the inner and outer padding of HMAC (RFC 2104).
_HMAC_BLOCK_BYTES = 64
_HMAC_PADS = (0x36, 0x5C)


def pseudonymize(text: Column, secret: str) -> Column:
    """Return the HMAC-SHA-256 of ``text``, which cannot be computed without ``secret``."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()
    if len(key) > _HMAC_BLOCK_BYTES:
        key = hashlib.sha256(key).digest()
    inner, outer = (
        lit(bytes(byte ^ padding for byte in key.ljust(_HMAC_BLOCK_BYTES, b"\0")))
        for padding in _HMAC_PADS
    )
    return sha2(
        concat(outer, unhex(sha2(concat(inner, text.cast("binary")), 256))), 256
    )


def deidentify(
    totals_df: DataFrame, roster: DataFrame, secret: str, min_group_size: int = 5
) -> DataFrame:
    """Return pseudonymized totals for students on the roster, with their city, grade and gender.

    Where too few students share these quasi-identifiers, gender is masked first, then city and
    grade as needed. Students whose group is still smaller than ``min_group_size`` are suppressed.
    """
    students_df = materialize(
        deduplicate_roster(roster)
        .select("student_id", struct(*_QUASI_IDENTIFIERS).alias("traits"))
        .join(totals_df, "student_id")
    )
    # Compute masking once per combination of quasi-identifiers rather than once per student.
    size = F.sum("count").over(Window.partitionBy(*_QUASI_IDENTIFIERS))
    groups_df = students_df.groupBy("traits").count().select("*", "traits.*")
    for column in _MASKING_ORDER:
        groups_df = groups_df.withColumn(
            column, when(size >= min_group_size, col(column))
        )
    valid_df = groups_df.withColumn("group_size", size).where(
        col("group_size") >= min_group_size
    )
    return null_safe_join(students_df, valid_df, ["traits"]).select(
        pseudonymize(col("student_id"), secret).alias("student_key"),
        *_QUASI_IDENTIFIERS,
        "group_size",
        *totals_df.drop("student_id").columns,
    )
