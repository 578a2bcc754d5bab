"""Profile tables loaded from CSV files that have no declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from studytrail.functions.columns import union_by_name
from studytrail.functions.sql import quote_identifier
from studytrail.session import scratch_folder
from studytrail.sources.csv_exports import iter_table_batches
from studytrail.storage.folder import HadoopDirectory

_PROFILE_SCHEMA = (
    "table_name string, column_name string, column_type string, row_count bigint, "
    "null_count bigint, distinct_count bigint, min_number double, max_number double, "
    "min_text string, max_text string"
)


def profile_tables(tables: DataFrame) -> DataFrame:
    """Compute exact counts and min/max per column for the tables listed by ``load_others``."""
    spark = tables.sparkSession
    profiles_dir = HadoopDirectory(spark, scratch_folder(spark, "profiles"))
    profiles_dir.create()
    numeric_value = coalesce(col("bigint").cast("double"), "double")
    is_null = numeric_value.isNull() & col("string").isNull()
    for batch in iter_table_batches(tables):
        (
            union_by_name(_unpivot_table(spark, table_info) for table_info in batch)
            .groupBy(
                "table_name", "column_name", "column_type", "bigint", "double", "string"
            )
            .count()
            .groupBy("table_name", "column_name", "column_type")
            .agg(
                (F.sum("count") - 1).alias("row_count"),
                (F.sum(when(is_null, col("count"))) - 1).alias("null_count"),
                count_if(~is_null).alias("distinct_count"),
                F.min(numeric_value).alias("min_number"),
                F.max(numeric_value).alias("max_number"),
                F.min("string").alias("min_text"),
                F.max("string").alias("max_text"),
            )
            .write.parquet(profiles_dir.location, mode="append")
        )
    return spark.read.schema(_PROFILE_SCHEMA).parquet(profiles_dir.location)


def _unpivot_table(spark: SparkSession, table_info: Row) -> DataFrame:
    """Unpivot a table to one row per value, with the value in a column named after its type.

    An extra all-null row is added first so that the columns of an empty table still appear.
    """
    df = union_by_name(
        [spark.table(table_info.sql_name).drop("path"), spark.range(1).select()]
    )
    cells = (
        struct(
            lit(header).alias("column_name"),
            lit(column_type).alias("column_type"),
            *(
                (
                    col(quote_identifier(name))
                    if dtype == column_type
                    else lit(None).cast(dtype)
                ).alias(dtype)
                for dtype in ("bigint", "double", "string")
            ),
        )
        for (header, _), (name, column_type) in zip(table_info.columns, df.dtypes)
    )
    return df.select(
        lit(table_info.table_name).alias("table_name"), inline(array(*cells))
    )
