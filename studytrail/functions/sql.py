"""Transformations written once in Spark SQL and used both on DataFrames and in catalog views."""

from __future__ import annotations

import functools
import re
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame


def sql_transform(query: Callable[..., str]) -> Callable[..., DataFrame]:
    """Wrap a function that builds SQL from relation names as a DataFrame transformation.

    The SQL builder is exposed as ``.sql``, with its output parenthesized for use as a subquery.
    Catalog views can only be defined in SQL, so this keeps them in sync with the DataFrame logic.
    """

    def build_subquery(*args: Any, **kwargs: Any) -> str:
        return f"({query(*args, **kwargs)})"

    @functools.wraps(query)
    def transform(*args: Any, **kwargs: Any) -> DataFrame:
        spark = args[0].sparkSession
        temp_views: list[str] = []

        def register_if_dataframe(arg: Any) -> Any:
            if not isinstance(arg, DataFrame):
                return arg
            temp_views.append(f"input_{uuid.uuid4().hex}")
            # Add a no-op filter: dropping a view of the original DataFrame would also uncache it.
            arg.where("true").createTempView(temp_views[-1])
            return temp_views[-1]

        try:
            return spark.sql(query(*map(register_if_dataframe, args), **kwargs))
        finally:
            for view in temp_views:
                spark.catalog.dropTempView(view)

    transform.sql = build_subquery
    return transform


def hash_prefixed_keys(keys: str) -> str:
    """Prefix window partition ``keys`` with their hash, leaving the row grouping unchanged.

    Sorting is faster when the first eight bytes of the leading key differ, which is rare for IDs.
    """
    return f"hash({keys}), {keys}"


def text_literal(text: str) -> str:
    """Quote ``text`` as a Spark SQL string literal, preventing ``${...}`` variable substitution."""
    return "'" + re.sub(r"[\\'$]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"


def quote_identifier(*parts: str) -> str:
    """Quote a column, table or namespace name for use in Spark SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)
