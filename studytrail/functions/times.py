"""Parsing and arithmetic for the logs' wall-clock timestamps.

All timestamps use ``timestamp_ntz``, so results are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, floor, lit, trunc

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

# Accepted format: date, space or T, time, optional fraction, optional UTC offset (ignored).
_TIMESTAMP_PATTERN = r"^ *((?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|[+-]\d\d:\d\d)? *\z"


def parse_timestamp_sql(col_name: str) -> str:
    """Return a SELECT expression that parses ``col_name`` as a timestamp, or null if invalid.

    Spark's cast accepts more formats than the logs allow, so the format is validated first. The
    single-element ``explode`` stops the optimizer from inlining the whole expression into every
    filter and join condition that references the timestamp.
    """
    without_zone = f"regexp_extract({col_name}, r'{_TIMESTAMP_PATTERN}', 1)"
    return f"explode(array(try_cast({without_zone} AS TIMESTAMP_NTZ)))"


def parse_timestamp(col_name: str) -> Column:
    """Return ``parse_timestamp_sql`` as a Column; pass it directly to ``select`` or ``withColumn``."""
    return expr(parse_timestamp_sql(col_name))


def time_bucket_sql(ts_col: str, minutes: int) -> str:
    """Return SQL for the non-negative index of the ``minutes``-wide bucket containing ``ts_col``."""
    return f"(({ts_col} - {_ORIGIN}) div INTERVAL '{minutes:d}' MINUTE)"


def time_bucket(ts_col: str, minutes: int) -> Column:
    """Return ``time_bucket_sql`` as a Column."""
    return expr(time_bucket_sql(ts_col, minutes))


def hour_start(ts_col: str) -> Column:
    """Truncate ``ts_col`` to the hour."""
    return expr(f"{_ORIGIN} + {time_bucket_sql(ts_col, 60)} * INTERVAL '1' HOUR")


def week_start(ts_col: str) -> Column:
    """Return the Monday of the week containing ``ts_col``."""
    return trunc(col(ts_col).cast("date"), "week")


def hours(count: int) -> Column:
    """Return an interval of ``count`` hours."""
    return expr(f"INTERVAL '{count:d}' HOUR")


def days(count: int) -> Column:
    """Return an interval of ``count`` days."""
    return expr(f"INTERVAL '{count:d}' DAY")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return (end - start).cast("decimal(18, 6)").cast("double")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, rounded down."""
    return floor(seconds_between(start, end) / 86_400)


def min_time_bound() -> Column:
    """Return an inclusive lower bound on valid timestamps, for intervals without a start."""
    return expr(_ORIGIN)


def max_time_bound() -> Column:
    """Return an exclusive upper bound on valid timestamps, for intervals without an end."""
    return expr("make_timestamp_ntz(99999, 1, 1, 0, 0, 0)")


def time_literal(moment: date | None) -> Column:
    """Return a ``timestamp_ntz`` literal; plain ``lit`` would apply the system time zone."""
    return lit(moment and moment.isoformat()).cast("timestamp_ntz")
