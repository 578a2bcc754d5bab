"""Split large CSV files at record boundaries so that they can be read in parallel.

Whether a line break is inside a quoted field depends on everything before it in the file. Tasks
therefore scan each chunk of lines for both starting states: inside quotes and outside quotes.
A window over the scan results, one small row per chunk, then resolves the actual state.

A split is a ``path`` and a byte range from ``start`` up to ``end`` (null for the last split).
"""

from __future__ import annotations

import codecs
import io
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lag, lead, lit, sequence, when

from studytrail.sources.export_files import read_files

# Caps how much of a file a task holds in memory. Only an unclosed quote makes a record this long.
MAX_SPLIT_BYTES = 2**30

# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_QUOTES = rb'(?<=[^,\n])"|"[^"]*+(?:""[^"]*+)*+"'
_BALANCED_QUOTES = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTES)
_RECORD = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTES)

_BOUNDARY_SCAN_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "first_line": pa.int64(),
        "ends_quoted": pa.bool_(),
        "first_record_if_quoted": pa.int64(),
        "ends_quoted_if_quoted": pa.bool_(),
    }
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ends_inside_quotes(text: bytes) -> bool:
    """Return whether CSV text that starts at a record boundary ends inside a quoted field."""
    return b'"' in text and not _BALANCED_QUOTES.fullmatch(text)


def whole_file_splits(files: DataFrame) -> DataFrame:
    """Return a single split covering each file."""
    return files.selectExpr("path", "0L AS start", "bigint(NULL) AS end")


def split_files(
    files: DataFrame, root: str, split_bytes: int, num_tasks: int
) -> DataFrame:
    """Split files at record boundaries about every ``split_bytes``. Files must not be empty."""

    def scan_chunk(file: pa.NativeFile, chunk: dict) -> list[pa.RecordBatch]:
        line_start, lines = _read_lines_in_range(file, chunk["offset"], split_bytes)
        quoted_lines = b'"' + lines
        rest_of_record = _RECORD.match(quoted_lines)
        result = {
            "path": chunk["path"],
            "first_line": line_start,
            "ends_quoted": ends_inside_quotes(lines),
            "first_record_if_quoted": rest_of_record
            and line_start + rest_of_record.end() - 1,
            "ends_quoted_if_quoted": ends_inside_quotes(quoted_lines),
        }
        return (
            []
            if line_start is None
            else [pa.RecordBatch.from_pylist([result], _BOUNDARY_SCAN_SCHEMA)]
        )

    offsets = sequence(lit(0), col("size") - 1, lit(split_bytes))
    chunks = files.select("path", explode(offsets).alias("offset"))
    return _resolve_splits(
        read_files(
            chunks.repartition(num_tasks), root, scan_chunk, _BOUNDARY_SCAN_SCHEMA
        )
    )


def _read_lines_in_range(
    file: pa.NativeFile, offset: int, length: int
) -> tuple[int | None, bytes]:
    """Return the offset and content of the lines starting in a byte range, or ``(None, b"")``."""
    reader = io.BufferedReader(file)
    if offset > 0:
        reader.seek(offset - 1)
        if not reader.readline(length).endswith(b"\n"):
            return None, b""
    line_start = reader.tell()
    lines = reader.read(offset + length - 1 - line_start) + reader.readline(
        MAX_SPLIT_BYTES
    )
    return line_start, lines if offset > 0 else lines.removeprefix(codecs.BOM_UTF8)


def _resolve_splits(scan_results: DataFrame) -> DataFrame:
    """Propagate the quote state across chunks and start a split at each chunk's first record.

    A chunk whose end state is the same for both starting states resets the state. Any other chunk
    preserves or toggles it, so the state is the parity of the toggle count since the last reset.
    """
    file_window = Window.partitionBy("path").orderBy("first_line")
    toggle = col("ends_quoted").cast("int")
    resets_state = col("ends_quoted") == col("ends_quoted_if_quoted")
    toggles_before_reset = F.max(
        when(resets_state, col("flips") - toggle).otherwise(0)
    ).over(file_window)
    starts_quoted = lag("leaves_quoted").over(file_window)
    start = when(starts_quoted, col("first_record_if_quoted")).otherwise(
        col("first_line")
    )
    return (
        scan_results.withColumn("flips", F.sum(toggle).over(file_window))
        .withColumn("leaves_quoted", (col("flips") - toggles_before_reset) % 2 == 1)
        .withColumn("start", start)
        .where(col("start").isNotNull())
        .select("path", "start", lead("start").over(file_window).alias("end"))
    )
