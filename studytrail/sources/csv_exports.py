"""Load the schools' CSV exports into one source table per file name.

Each school's export is a folder. Only ``FOLDER/STEM.csv`` is loaded; archives in subfolders and
other file types are skipped. Each file loads atomically, and a failed file never blocks the others.
"""

from __future__ import annotations

import hashlib
import itertools
import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    ifnull,
    lit,
    md5,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
)

from studytrail.functions.columns import first_match, union_by_name
from studytrail.privacy.erased import exclude_erased
from studytrail.session import (
    checkpoint,
    materialize,
    run_concurrently,
    scratch_folder,
    settings,
)
from studytrail.sources import csv_pieces, csv_records, export_files
from studytrail.sources.schemas import EXPORT_SCHEMAS, SOURCES
from studytrail.storage.folder import HadoopDirectory
from studytrail.storage.warehouse import Warehouse, sanitize_name, sanitize_name_column

# Strings that spreadsheets and export tools write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_UNSAFE_PATH_PATTERN = r"(^|/)\.{0,2}(/|\z)"
_INTEGER_PATTERN = r"^[+-]?\d+\z"
_DECIMAL_PATTERN = r"^[+-]?(\d++\.?\d*+|\.\d+)([eE][+-]?\d+)?\z"

# Ordered narrowest to widest. A column gets the widest type that any of its values requires.
_INFERRED_TYPES = ("bigint", "double", "string")

_BYTES_PER_SPLIT = 32 * 2**20
_BYTES_PER_TASK = 8 * _BYTES_PER_SPLIT
_BYTES_PER_BATCH = 2 * 2**20
_MAX_TASKS = 100_000
_TABLE_BATCH_SIZE = 64

# Staging partition for the per-split summaries. Records are partitioned by table name hash.
_SUMMARIES = "summaries"


def unpack_files(files: DataFrame, folder: str) -> DataFrame:
    """Write each row's ``content`` to a file at its ``path`` under ``folder``.

    Returns the paths that were rejected because they don't name a file inside the folder.
    """
    spark = files.sparkSession
    target_dir = HadoopDirectory(spark, folder)
    target_dir.create()
    is_unsafe = col("path").rlike(_UNSAFE_PATH_PATTERN)
    # Each row is a whole file, so an Arrow batch with the default row count would be huge.
    with settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _BYTES_PER_BATCH}
    ):
        export_files.write_files(files.where(~is_unsafe), target_dir.location)
    return files.where(is_unsafe).select("path")


def table_name_from_path(path_col: str, flat: bool = False) -> Column:
    """Extract the target table name from a file path, or null if the file should be skipped."""
    school_prefix = "" if flat else "[^/]+/"
    return nullif(
        regexp_extract(path_col, rf"^{school_prefix}([^/]+)\.csv\z", 1), lit("")
    )


class CsvExports:
    """Parses the files of an export folder once and exposes the staged records as tables.

    Args:
        files: The relative ``path`` and the ``size`` of each file.
        folder: The root folder, with one subfolder per school.
        flat: Whether ``folder`` is instead a single export that contains the files directly.
        piece_bytes: Approximate split size. Larger files are split and read in parallel.
        scratch: Staging folder for parsed records. Defaults to one deleted on application exit.
    """

    def __init__(
        self,
        files: DataFrame,
        folder: str,
        flat: bool = False,
        piece_bytes: int = _BYTES_PER_SPLIT,
        scratch: str | None = None,
    ) -> None:
        self._spark = files.sparkSession
        self._root = HadoopDirectory(self._spark, folder).location
        self._table_name = table_name = table_name_from_path("path", flat).alias(
            "table_name"
        )
        files = checkpoint(files)
        self._skipped = files.where(table_name.isNull())
        splits = self._pieces_of(files.where(table_name.isNotNull()), piece_bytes)
        partition_key = when(col("record").isNull(), _SUMMARIES).otherwise(
            md5(table_name)
        )
        parsed = csv_records.parse_csv_splits(splits, self._root).withColumn(
            "shelf", partition_key
        )
        scratch = (
            f"{scratch}/records" if scratch else scratch_folder(self._spark, "records")
        )
        parsed.write.partitionBy("shelf").parquet(scratch)
        self._staged = self._spark.read.schema(parsed.schema).parquet(scratch)
        self._files = (
            self._staged.where(col("shelf") == _SUMMARIES)
            .groupBy("path", table_name)
            .agg(
                F.min("header").alias("header"),
                F.min("problem").alias("problem"),
                F.sum("records").alias("records"),
            )
        )
        self._loaded = self._files.where(col("problem").isNull())

    @classmethod
    def find(
        cls,
        spark: SparkSession,
        folder: str,
        flat: bool = False,
        piece_bytes: int = _BYTES_PER_SPLIT,
    ) -> CsvExports:
        """Create an instance from all files in ``folder``."""
        files = export_files.list_files(spark, HadoopDirectory(spark, folder).location)
        return cls(files, folder, flat, piece_bytes)

    def report(self) -> DataFrame:
        """Return each file's target table, load status, row count and error, if any."""
        has_failed = col("problem").isNotNull()
        cases = {"skipped": col("table_name").isNull(), "failed": has_failed}
        status = first_match(cases, otherwise="loaded").alias("status")
        rows_loaded = coalesce(when(~has_failed, col("records")), lit(0))
        return union_by_name([self._files, self._skipped]).select(
            "path", "table_name", status, rows_loaded.alias("rows_loaded"), "problem"
        )

    def read(self, table_name: str) -> DataFrame:
        """Return all records for a table, with ``path`` as the first column.

        Source tables have their declared columns, followed by any extra columns as strings. In
        other tables, each column gets the narrowest type that fits all its values.
        """
        table_info = self._layouts(table_name).first()
        return self._typed_records(
            table_name, dict(table_info.columns) if table_info else {}
        )

    def load(
        self, warehouse: Warehouse, table_names: Sequence[str] | None = None
    ) -> dict[str, DataFrame]:
        """Overwrite the named tables and the load report, and return the written tables.

        If ``table_names`` is omitted, load the four sources and run ``load_others`` for the rest.
        """

        def load_table(name: str) -> DataFrame:
            return _store(warehouse, name, self.read(name))

        names = table_names or SOURCES
        writes = [partial(load_table, name) for name in names]
        writes.append(
            partial(
                warehouse.replace_table, "quality", "csv_load_report", self.report()
            )
        )
        if table_names is None:
            writes.append(partial(self.load_others, warehouse))
        return dict(zip(names, run_concurrently(self._spark, operator.call, writes)))

    def load_others(self, warehouse: Warehouse) -> DataFrame:
        """Overwrite one table for each file name that doesn't match a declared source.

        Returns ``quality.csv_tables``, which lists each table's ``table_name``, ``sql_name`` and
        ``columns`` (header name and type).
        """

        def load_table(table_info: Row) -> None:
            df = self._typed_records(table_info.table_name, dict(table_info.columns))
            _store(warehouse, table_info.table_name, df)

        prefix = lit(f"{warehouse.namespace('source')}.")
        sql_name = concat(prefix, sanitize_name_column(col("table_name"))).alias(
            "sql_name"
        )
        schemas = materialize(self._layouts().select("table_name", sql_name, "columns"))
        for batch in iter_table_batches(schemas):
            run_concurrently(self._spark, load_table, batch)
        return warehouse.replace_table("quality", "csv_tables", schemas)

    def column_types(self) -> DataFrame:
        """Count files by table, column and inferred type to detect schema drift."""
        table_files = F.sum("first_columns").over(Window.partitionBy("table_name"))
        inferred_type = ifnull("widest", lit("empty")).alias("inferred_type")
        return (
            self._loaded.select("*", posexplode("header").alias("place", "column_name"))
            .join(
                _infer_column_types(self._records(), col("path")),
                ["path", "column_name"],
                "left",
            )
            .groupBy("table_name", "column_name", inferred_type)
            .agg(
                count("*").alias("file_count"),
                count_if(col("place") == 0).alias("first_columns"),
            )
            .withColumn("table_files", table_files)
            .drop("first_columns")
        )

    def _records(self) -> DataFrame:
        """Return the staged records, excluding files with any failed split."""
        is_summary = col("shelf") == _SUMMARIES
        failed_paths = self._staged.where(
            is_summary & col("problem").isNotNull()
        ).select("path")
        return self._staged.where(~is_summary).join(failed_paths, "path", "left_anti")

    def _layouts(self, table_name: str | None = None) -> DataFrame:
        """Return the ``columns``, sorted by name, of one table or of all non-source tables."""
        names = SOURCES if table_name is None else [table_name]
        is_selected = col("table_name").isin(*names) == lit(table_name is not None)
        columns = (
            self._loaded.where(is_selected)
            .withColumn("column_name", explode("header"))
            .groupBy("table_name", "column_name")
            .agg(F.sum("records").alias("records"))
        )
        column_type = lit("string")
        if table_name not in SOURCES:
            partition_filter = col("shelf").isin(
                *map(_table_partition_key, names)
            ) == lit(table_name is not None)
            inferred_types = _infer_column_types(
                self._records().where(partition_filter), self._table_name
            )
            columns = columns.join(
                inferred_types, ["table_name", "column_name"], "left"
            )
            has_rows = F.max("records").over(Window.partitionBy("table_name")) > 0
            column_type = coalesce("widest", when(has_rows, "double"), column_type)
        return (
            columns.withColumn("column_type", column_type)
            .groupBy("table_name")
            .agg(
                sort_array(collect_list(struct("column_name", "column_type"))).alias(
                    "columns"
                )
            )
        )

    def _typed_records(
        self, table_name: str, inferred_types: Mapping[str, str]
    ) -> DataFrame:
        schema = EXPORT_SCHEMAS.get(table_name, ())
        declared_types = {field.name: field.dataType.simpleString() for field in schema}
        dtypes = {**declared_types, **inferred_types, **declared_types}
        values = (
            _try_cast_field(col("record")[name], dtype)
            for name, dtype in dtypes.items()
        )
        records = self._records().where(
            col("shelf") == _table_partition_key(table_name)
        )
        return records.select("path", *values).toDF(
            *_deduplicate_column_names(["path", *dtypes])
        )

    def _pieces_of(self, files: DataFrame, piece_bytes: int) -> DataFrame:
        is_large = col("size") > piece_bytes
        total_bytes, num_large_files = files.agg(
            F.sum("size"), count_if(is_large)
        ).first()
        splits = csv_pieces.whole_file_splits(files.where(~is_large))
        if num_large_files:
            num_tasks = self._tasks(total_bytes)
            large_file_splits = csv_pieces.split_files(
                files.where(is_large), self._root, piece_bytes, num_tasks
            )
            splits = splits.unionByName(large_file_splits)
        return splits.repartition(self._tasks(total_bytes or 0))

    def _tasks(self, total_bytes: int) -> int:
        """Return a task count that keeps tasks short and uses every core unless input is small."""
        min_tasks = min(
            self._spark.sparkContext.defaultParallelism, 1 + total_bytes // 2**20
        )
        return max(min_tasks, min(total_bytes // _BYTES_PER_TASK, _MAX_TASKS))


def iter_table_batches(tables: DataFrame) -> Iterator[tuple[Row, ...]]:
    """Iterate over a table listing in batches without collecting all of it to the driver."""
    return itertools.batched(tables.toLocalIterator(), _TABLE_BATCH_SIZE)


def _store(warehouse: Warehouse, table_name: str, df: DataFrame) -> DataFrame:
    filtered_df = exclude_erased(warehouse, df) if table_name in SOURCES else df
    return warehouse.replace_table("source", sanitize_name(table_name), filtered_df)


def _table_partition_key(table_name: str) -> str:
    return hashlib.md5(table_name.encode()).hexdigest()


def _infer_column_types(records: DataFrame, group_key: Column) -> DataFrame:
    """Infer the type that fits all of a column's values per group, omitting all-null columns."""
    field = col("field")
    type_rank = (
        when(
            _try_cast_field(field, "bigint").isNotNull(),
            _INFERRED_TYPES.index("bigint"),
        )
        .when(field.rlike(_DECIMAL_PATTERN), _INFERRED_TYPES.index("double"))
        .otherwise(_INFERRED_TYPES.index("string"))
    )
    return (
        records.select("path", explode("record").alias("column_name", "field"))
        .where(~field.isin(*NULL_MARKERS))
        .groupBy(group_key, "column_name")
        .agg(lit(list(_INFERRED_TYPES))[F.max(type_rank)].alias("widest"))
    )


def _try_cast_field(field: Column, dtype: str) -> Column:
    """Cast a field to ``dtype``, returning null for null markers and invalid values."""
    if dtype == "string":
        return when(~field.isin(*NULL_MARKERS), field)
    pattern = _INTEGER_PATTERN if dtype == "bigint" else _DECIMAL_PATTERN
    return when(field.rlike(pattern), field.try_cast(dtype))


def _deduplicate_column_names(headers: Iterable[str]) -> list[str]:
    """Make column names unique with numeric suffixes, ignoring case as Spark does."""
    names: dict[str, str] = {}
    for header in headers:
        base = header or "unnamed"
        candidates = itertools.chain(
            [base], (f"{base}_{n}" for n in itertools.count(2))
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[name.lower()] = name
    return list(names.values())
