"""List, read and write export files from inside Spark tasks.

All paths are relative to ``root``, a fully qualified location.
"""

from __future__ import annotations

import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

Batches = Iterable[pa.RecordBatch]

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's ``content`` to its ``path``. Task retries are idempotent."""

    def write_partition(batches: Batches) -> Batches:
        filesystem, base_path = _open(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                target = f"{base_path}/{path}"
                filesystem.create_dir(posixpath.dirname(target))
                with filesystem.open_output_stream(target, compression=None) as stream:
                    stream.write(content.as_buffer())
        return iter(())

    files.mapInArrow(write_partition, "path string").write.format("noop").mode(
        "append"
    ).save()


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List the ``path`` and ``size`` of every file under ``root``, recursing on the executors."""

    def list_recursively(batches: Batches) -> Batches:
        filesystem, base_path = _open(root)
        for entry in _rows(batches):
            entry_info = filesystem.get_file_info(f"{base_path}/{entry['name']}")
            selector = fs.FileSelector(entry_info.path, recursive=True)
            descendants = (
                [] if entry_info.is_file else filesystem.get_file_info(selector)
            )
            files = [
                {"path": info.path[len(base_path) + 1 :], "size": info.size}
                for info in (entry_info, *descendants)
                if info.is_file
            ]
            if files:
                yield pa.RecordBatch.from_pylist(files)

    filesystem, base_path = _open(root)
    names = [
        info.base_name for info in filesystem.get_file_info(fs.FileSelector(base_path))
    ]
    entries = spark.createDataFrame(pa.table({"name": pa.array(names, pa.string())}))
    return entries.mapInArrow(list_recursively, "path string, size bigint")


def read_files(
    rows: DataFrame,
    root: str,
    read_fn: Callable[[pa.NativeFile, dict], Batches],
    schema: pa.Schema,
) -> DataFrame:
    """Open the file at each row's ``path`` and combine the batches from ``read_fn(file, row)``."""

    def read_partition(batches: Batches) -> Batches:
        filesystem, base_path = _open(root)
        for row in _rows(batches):
            with filesystem.open_input_file(f"{base_path}/{row['path']}") as file:
                yield from read_fn(file, row)

    return rows.mapInArrow(read_partition, from_arrow_schema(schema))


def _open(root: str) -> tuple[fs.FileSystem, str]:
    scheme, _, path = root.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@')}"
    )


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
