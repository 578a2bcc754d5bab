"""A warehouse that registers its tables and views in the catalog, one namespace per layer."""

from __future__ import annotations

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    sha2,
    when,
)
from pyspark.sql.types import StructType

from studytrail.functions.sql import quote_identifier, text_literal
from studytrail.session import shared_folder
from studytrail.storage.folder import HadoopDirectory
from studytrail.storage.table import Result, VersionedTable

_CATALOG_LOCK = threading.Lock()
_SAFE_NAME_PATTERN = "[a-z0-9][a-z0-9_]{0,127}"


def is_safe_name(name: str) -> bool:
    """Return whether ``name`` is a valid table name in any catalog and file system."""
    return re.fullmatch(_SAFE_NAME_PATTERN, name) is not None


def sanitize_name(name: str) -> str:
    """Return ``name`` if it is safe, otherwise a slug with a hash suffix to avoid collisions."""
    if is_safe_name(name):
        return name
    slug = "_".join(re.findall("[A-Za-z0-9]+", name)).lower()[:100] or "table"
    return f"{slug}_{hashlib.sha256(name.encode()).hexdigest()[:12]}"


def sanitize_name_column(name: Column) -> Column:
    """Build the column expression equivalent of ``sanitize_name``."""
    slug = lower(array_join(regexp_extract_all(name, lit("[A-Za-z0-9]+"), 0), "_"))
    prefix = when(slug == "", "table").otherwise(slug.substr(1, 100))
    sanitized = concat_ws("_", prefix, sha2(name, 256).substr(1, 12))
    return when(name.rlike(rf"^{_SAFE_NAME_PATTERN}\z"), name).otherwise(sanitized)


class Warehouse:
    """Stores each table under ``location/NAMESPACE/NAME`` and registers it as ``NAMESPACE.NAME``.

    Args:
        spark: The session whose catalog is used.
        location: The root folder for tables. Defaults to a new subfolder of the shared folder.
        namespaces: Namespace overrides for layers such as ``gold``, which otherwise use the layer
            name. Overrides are trimmed and no prefix is added; None or a blank value means
            ``default_namespace``.
        default_namespace: The namespace for layers whose override is None or blank.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        namespaces: Mapping[str, str | None] | None = None,
        default_namespace: str = "default",
    ) -> None:
        self.spark = spark
        location = location or f"{shared_folder(spark)}/warehouse-{uuid.uuid4().hex}"
        self.location = HadoopDirectory(spark, location).location
        self._namespaces = dict(namespaces or {})
        self._default_namespace = default_namespace

    def namespace(self, layer: str) -> str:
        """Return the catalog namespace for a layer."""
        return (
            self._namespaces.get(layer, layer) or ""
        ).strip() or self._default_namespace

    def relation(self, layer: str, name: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return quote_identifier(self.namespace(layer), name)

    def path(self, layer: str, name: str) -> str:
        """Return a table's path. The name is sanitized because it may come from data."""
        return f"{self.location}/{self.namespace(layer)}/{sanitize_name(name)}"

    def table(self, layer: str, name: str) -> VersionedTable:
        """Return a handle to a table, which need not exist yet."""
        return VersionedTable(self.spark, self.path(layer, name))

    def table_names(self, layer: str) -> list[str]:
        """List the existing tables in a layer that have catalog-safe names."""
        names = HadoopDirectory(
            self.spark, f"{self.location}/{self.namespace(layer)}"
        ).names("*")
        return [
            name
            for name in filter(is_safe_name, names)
            if self.table(layer, name).exists()
        ]

    def all_tables(self) -> list[VersionedTable]:
        """Return the existing tables in all layers, including those nested in a job's folder."""
        root = HadoopDirectory(self.spark, self.location)
        commit_dirs = root.locations("*/*/commits") + root.locations("*/*/*/commits")
        tables = (
            VersionedTable(self.spark, path.removesuffix("/commits"))
            for path in commit_dirs
        )
        return [table for table in tables if table.exists()]

    def replace_table(
        self, layer: str, name: str, df: DataFrame, label: str | None = None
    ) -> DataFrame:
        """Overwrite a table with ``df``, register it in the catalog, and read it back."""
        self.table(layer, name).replace(df, label)
        return self.publish_table(layer, name)

    def export(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite the files in ``exports/NAME`` for downstream consumers, and read them back."""
        exports = HadoopDirectory(
            self.spark, f"{self.location}/{self.namespace('exports')}"
        )
        exports.replace_folder(
            name, df.write.format(file_format).partitionBy(*partition_by).save
        )
        return self.spark.read.load(
            f"{exports.location}/{name}", file_format, df.schema
        )

    def publish_table(self, layer: str, name: str) -> DataFrame:
        """Register a table's current version in the catalog, and return its rows."""
        table = self.table(layer, name)
        df = table.read()
        self.publish_folder(layer, name, table.pattern(), df.schema)
        return df

    def keep_published(self, layer: str, name: str, result: Result) -> str:
        """Register a table in the catalog, now and after each commit, and return its SQL name.

        The registration is saved in the warehouse so that ``publish_kept`` can restore it in a
        later session.
        """
        root = HadoopDirectory(self.spark, self.location)
        entry = f"published/{layer}.{name}.json"
        if not root.exists(entry):
            path = result.table.location.removeprefix(f"{self.location}/")
            root.publish_text(entry, json.dumps([layer, name, path, *result[1:]]))
        result.table.after_commit = lambda: self._publish_result(layer, name, result)
        if result.table.exists():
            result.table.after_commit()
        return self.relation(layer, name)

    def publish_kept(self) -> list[str]:
        """Register all existing tables saved by ``keep_published``, and return their SQL names."""
        registry = HadoopDirectory(self.spark, f"{self.location}/published")
        names = []
        for entry in registry.names("*.json"):
            layer, name, path, *result_args = json.loads(registry.read_text(entry))
            table = VersionedTable(self.spark, f"{self.location}/{path}")
            if table.exists():
                names.append(
                    self._publish_result(layer, name, Result(table, *result_args))
                )
        return names

    def _publish_result(self, layer: str, name: str, result: Result) -> str:
        path_glob = result.table.pattern()
        schema = result.table.schema()
        visible_schema = StructType(
            [field for field in schema if field.name not in result.hidden]
        )
        if result.condition == "true":
            return self.publish_folder(layer, name, path_glob, visible_schema)
        base_table = self.publish_folder(layer, f"{name}_stored", path_glob, schema)
        columns = ", ".join(map(quote_identifier, visible_schema.names))
        query = f"SELECT {columns} FROM {base_table} WHERE {result.condition}"
        return self.publish_view(layer, name, query)

    def publish_folder(
        self, layer: str, name: str, folder: str, schema: StructType
    ) -> str:
        """Register fully written Parquet files as an external table, and return its SQL name."""
        location = text_literal(HadoopDirectory(self.spark, folder).location)
        columns = [(field.name, field.dataType.simpleString()) for field in schema]
        with self._changing(layer, name) as relation:
            exists = self.spark.catalog.tableExists(relation)
            if exists and self._columns(relation) == columns:
                self.spark.sql(f"ALTER TABLE {relation} SET LOCATION {location}")
                return relation
            if exists:
                self.spark.sql(f"DROP TABLE {relation}")
            definition = f"({schema.toDDL()}) USING parquet LOCATION {location}"
            self.spark.sql(f"CREATE TABLE {relation} {definition}")
            return relation

    def publish_view(self, layer: str, name: str, query: str) -> str:
        """Create or replace a catalog view, and return its SQL name."""
        with self._changing(layer, name) as relation:
            self.spark.sql(f"CREATE OR REPLACE VIEW {relation} AS {query}")
            return relation

    def view_query(self, layer: str, name: str) -> str:
        """Return a view's SQL definition, or an empty string if there is no such view."""
        relation = self.relation(layer, name)
        if not self.spark.catalog.tableExists(relation):
            return ""
        return dict(self._describe(relation)).get("View Text", "")

    @contextmanager
    def _changing(self, layer: str, name: str) -> Iterator[str]:
        """Yield a relation's SQL name under the catalog lock, creating its namespace if needed."""
        namespace = quote_identifier(self.namespace(layer))
        location = text_literal(f"{self.location}/{self.namespace(layer)}")
        with _CATALOG_LOCK:
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {location}"
            )
            yield self.relation(layer, name)

    def _describe(self, relation: str) -> list[tuple[str, str]]:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {relation}").collect()
        return [(row.col_name, row.data_type) for row in rows]

    def _columns(self, relation: str) -> list[tuple[str, str]]:
        """Return the column names and types of an external table.

        Other relations are rejected, since replacing a managed table would delete its files.
        """
        description = self._describe(relation)
        if ("Type", "EXTERNAL") not in description:
            raise ValueError(f"{relation} is taken by a view or a managed table")
        return description[: description.index(("", ""))]
