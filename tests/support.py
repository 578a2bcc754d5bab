"""Test helpers for building small source tables and comparing results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from studytrail import Logs, definitions
from studytrail.sources import schemas

# Base timestamp (a Monday). Test rows specify their times as hour offsets from it.
START = datetime(2026, 8, 3)

SourceRow = tuple[str, dict]


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def _log_row(
    table: str, student, activity, time, loaded: float | None, **fields
) -> SourceRow:
    """Build a log row. ``time`` is an hour offset from ``START`` or a string stored verbatim."""
    is_hour_offset = isinstance(time, int | float)
    if loaded is None:
        loaded = time if is_hour_offset else 0
    return table, {
        "student_id": student,
        "activity_id": activity,
        schemas.TIME_COLUMN[table]: str(at(time)) if is_hour_offset else time,
        "loaded_at": at(loaded),
        **fields,
    }


def message(
    student, activity, time, direction, kind, payload=None, loaded=None
) -> SourceRow:
    fields = {"direction": direction, "message_type": kind, "payload": payload}
    return _log_row(schemas.MESSAGES, student, activity, time, loaded, **fields)


def prompt_row(student, activity, time, loaded=None) -> SourceRow:
    return message(student, activity, time, "outbound", "video_link", loaded=loaded)


def video_row(
    student, time, progress, kind="video_progress", activity="own", loaded=None
) -> SourceRow:
    fields = {"event_type": kind, "progress_percent": progress}
    return _log_row(schemas.VIDEO, student, activity, time, loaded, **fields)


def assessment_row(
    student, time, kind, step, marks=(None, None), activity="own", loaded=None
) -> SourceRow:
    fields = {
        "assessment_type": kind,
        "event_type": step,
        "score": marks[0],
        "max_score": marks[1],
    }
    return _log_row(schemas.ASSESSMENTS, student, activity, time, loaded, **fields)


def roster_row(student, school="north", grade=7, phone=None, **fields) -> SourceRow:
    row = {
        "student_id": student,
        "school_id": school,
        "grade": grade,
        "parent_phone": phone,
    }
    return schemas.ROSTER, row | fields


def update(number, student, hours, deleted=False, **fields) -> SourceRow:
    change_metadata = {
        "update_id": number,
        "updated_at": at(hours),
        "is_deleted": deleted,
    }
    return schemas.ROSTER_UPDATES, roster_row(student, **fields)[1] | change_metadata


def landing_file_row(path: str, content: str) -> SourceRow:
    return schemas.LANDING_FILES, {"path": path, "content": content}


def erasure_request_row(student: str | None) -> SourceRow:
    return schemas.ERASURE_REQUESTS, {
        "request_id": 0,
        "student_id": student,
        "requested_at": START,
    }


def _to_arrow_table(table_name: str, rows: Iterable[SourceRow]) -> pa.Table:
    schema = to_arrow_schema(schemas.TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [row for table, row in rows if table == table_name], schema
    )


def write_tables(data_dir: Path, rows: list[SourceRow]) -> str:
    """Write ``rows`` to ``data_dir`` as one Parquet file per source table."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in schemas.TABLE_SCHEMAS:
        pq.write_table(_to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_log_files(data_dir: Path, batches: Iterable[list[SourceRow]]) -> str:
    """Write each log table to ``data_dir`` with one ``<index>.parquet`` file per batch."""
    for index, rows in enumerate(batches):
        for name in schemas.LOGS:
            (data_dir / f"{name}.parquet").mkdir(parents=True, exist_ok=True)
            pq.write_table(
                _to_arrow_table(name, rows),
                data_dir / f"{name}.parquet" / f"{index}.parquet",
            )
    return str(data_dir)


def write_files(base_dir: Path, files: dict[str, str | bytes]) -> str:
    """Write ``files``, a mapping of relative path to content, under ``base_dir``."""
    for path, content in files.items():
        (base_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(base_dir)


def create_source_df(
    spark: SparkSession, table_name: str, rows: list[SourceRow]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_name, rows), schemas.TABLE_SCHEMAS[table_name]
    )


def create_logs(spark: SparkSession, rows: list[SourceRow]) -> Logs:
    return Logs(*(create_source_df(spark, name, rows) for name in schemas.LOGS))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with an in-memory copy of the source tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in schemas.TABLE_SCHEMAS:
        connection.execute(f"CREATE TABLE {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def run_reference_query(
    source: str | duckdb.DuckDBPyConnection, name: str, outer_query: str = "FROM {}"
) -> list:
    """Run the named SQL definition in DuckDB, wrapped in ``outer_query``, and return the rows."""
    connection = connect_duckdb(source) if isinstance(source, str) else source
    return connection.execute(
        outer_query.format(f"({definitions.build_standalone_sql(name)})")
    ).fetchall()


def _normalize_value(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.10g}") + 0.0
    if isinstance(value, dict):
        return _normalize_value(list(value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, counting duplicates and tolerating float rounding."""
    actual_counts, expected_counts = (
        Counter(
            map(
                _normalize_value,
                rows.collect() if isinstance(rows, DataFrame) else rows,
            )
        )
        for rows in (actual, expected)
    )
    unexpected = sorted((actual_counts - expected_counts).elements(), key=repr)
    missing = sorted((expected_counts - actual_counts).elements(), key=repr)
    assert unexpected == [tuple(map(_with_tolerance, row)) for row in missing]


def _with_tolerance(value):
    """Wrap floats in ``pytest.approx``, since nearly equal values can round differently."""
    return (
        pytest.approx(value, rel=2e-9, abs=1e-9) if isinstance(value, float) else value
    )
