"""Parse CSV file splits inside Spark tasks.

Spark's CSV source can't load the schools' exports: it binds columns by position although column
order varies by school, can't reject an individual file, silently skips empty files, and can't
split a file with multiline fields. Instead, Spark distributes the splits across tasks, and each
task parses its splits with Arrow's CSV reader.
"""

from __future__ import annotations

import codecs
import csv
import io
import itertools
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyarrow import csv as arrow_csv
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from studytrail.sources.csv_pieces import MAX_SPLIT_BYTES, ends_inside_quotes
from studytrail.sources.export_files import read_files

_PARSED_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "record": pa.map_(pa.string(), pa.string()),
        "header": pa.list_(pa.string()),
        "records": pa.int64(),
        "problem": pa.string(),
    }
)

# Arrow's reader misses commas and quotes just after a NUL, and treats a bare carriage return as a
# record terminator when only LF and CRLF should be. Both characters are escaped during parsing.
_BARE_CARRIAGE_RETURN = r"\r(?!\n)"
_NEEDS_ESCAPING = re.compile(rf"\0|{_BARE_CARRIAGE_RETURN}".encode())
_ESCAPES = {b"\x01": b"\x01\x02", b"\0": b"\x01\x03", b"\r": b"\x01\x04"}

# Placeholder for a carriage return in a header; it cannot occur in valid UTF-8.
_SURROGATE = "\ud800"

_RECORDS_PER_BATCH = 10_000

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def parse_csv_splits(splits: DataFrame, root: str) -> DataFrame:
    """Parse each split once into rows tagged with the file's ``path``.

    Each ``record`` maps header names to values. Each split also emits a summary row with a null
    ``record`` and either the file's ``header`` and a count of ``records``, or a ``problem``.
    """

    def parse_split(file: pa.NativeFile, split: dict) -> Iterator[pa.RecordBatch]:
        try:
            header, data_offset = _read_header(file)
            bounds = split["start"], split["end"] or file.size()
            start, end = (max(bound, data_offset) for bound in bounds)
            records = _records(file, start, end, len(header))
        except (ValueError, csv.Error) as error:
            summary = {"problem": str(error)}
        else:
            summary = {"header": header, "records": len(records)}
            for batch in records.to_batches(_RECORDS_PER_BATCH):
                yield _to_map_batch(split["path"], header, batch)
        yield pa.RecordBatch.from_pylist(
            [{"path": split["path"], **summary}], _PARSED_SCHEMA
        )

    return read_files(splits, root, parse_split, _PARSED_SCHEMA)


def _to_map_batch(
    path: str, header: list[str], records: pa.RecordBatch
) -> pa.RecordBatch:
    num_rows, num_cols = len(records), len(header)
    row_indices, col_indices = np.divmod(np.arange(num_rows * num_cols), num_cols)
    fields = pa.concat_arrays(records.columns).take(
        col_indices * num_rows + row_indices
    )
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    maps = pa.MapArray.from_arrays(offsets, pa.array(header).take(col_indices), fields)
    summary_nulls = (pa.nulls(num_rows, dtype) for dtype in _PARSED_SCHEMA.types[2:])
    return pa.record_batch(
        [pa.repeat(path, num_rows), maps, *summary_nulls], _PARSED_SCHEMA
    )


def _read_header(file: pa.NativeFile) -> tuple[list[str], int]:
    """Return the header's column names and the byte offset where the data records start."""
    bom = codecs.BOM_UTF8 if file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8 else b""
    file.seek(len(bom))
    text_stream = io.TextIOWrapper(file, encoding="utf-8", newline="\n")
    lines, raw_lines = itertools.tee(text_stream)
    csv.field_size_limit(MAX_SPLIT_BYTES)
    reader = csv.reader(
        (re.sub(_BARE_CARRIAGE_RETURN, _SURROGATE, line) for line in lines), strict=True
    )
    names = next(filter(None, reader), None)
    text_stream.detach()
    if names is None:
        raise ValueError("the file has no header")
    if len(set(names)) < len(names):
        raise ValueError("the header repeats a name")
    data_offset = len(
        bom + "".join(itertools.islice(raw_lines, reader.line_num)).encode()
    )
    return [name.replace(_SURROGATE, "\r") for name in names], data_offset


def _records(file: pa.NativeFile, start: int, end: int, num_cols: int) -> pa.Table:
    """Read a split into ``num_cols`` string columns, padding short records with empty fields."""
    if end - start > MAX_SPLIT_BYTES:
        raise ValueError(f"a record after byte {start} is too long to read")
    text = file.read_at(end - start, start)
    if ends_inside_quotes(text):
        raise ValueError(f"a quote after byte {start} is never closed")
    if b"\0" not in text and text.count(b"\r") == text.count(b"\r\n"):
        return _parse_with_padding(text, num_cols)
    text = _NEEDS_ESCAPING.sub(
        lambda match: _ESCAPES[match[0]], text.replace(b"\x01", _ESCAPES[b"\x01"])
    )
    records = _parse_with_padding(text, num_cols)
    return pa.table(list(map(_unescape_fields, records.columns)), schema=records.schema)


def _unescape_fields(fields: pa.ChunkedArray) -> pa.ChunkedArray:
    for character, escaped in reversed(_ESCAPES.items()):
        fields = compute.replace_substring(fields, escaped, character)
    return fields


def _parse_with_padding(text: bytes, num_cols: int) -> pa.Table:
    records, invalid_rows = _parse(text, num_cols)
    if not invalid_rows:
        return records
    if (max_fields := max(row.actual_columns for row in invalid_rows)) > num_cols:
        raise ValueError(
            f"a record has {max_fields} fields, but the header only {num_cols}"
        )
    padded = "\n".join(
        row.text + "," * (num_cols - row.actual_columns) for row in invalid_rows
    )
    return pa.concat_tables([records, _parse(padded.encode(), num_cols)[0]])


def _parse(text: bytes, num_cols: int) -> tuple[pa.Table, list[arrow_csv.InvalidRow]]:
    """Parse ``text`` into records with ``num_cols`` fields and invalid rows with more or fewer."""
    names = list(map(str, range(num_cols)))
    invalid_rows = []

    def collect_invalid_row(row: arrow_csv.InvalidRow) -> str:
        invalid_rows.append(row)
        return "skip"

    # Prepend an empty line so that Arrow can't mistake the first character for a byte-order mark.
    text = b"\n" + text
    records = arrow_csv.read_csv(
        pa.BufferReader(text),
        arrow_csv.ReadOptions(
            column_names=names, block_size=len(text), use_threads=False
        ),
        arrow_csv.ParseOptions(
            newlines_in_values=True, invalid_row_handler=collect_invalid_row
        ),
        arrow_csv.ConvertOptions(column_types=dict.fromkeys(names, pa.string())),
    )
    return records, invalid_rows
