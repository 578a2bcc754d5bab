"""Split the logs into valid rows for the models and quarantined rows for review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from studytrail.functions.columns import all_of, first_match, all_not_null
from studytrail.functions.times import parse_timestamp
from studytrail.operators.lookups import BROADCAST_BYTES, materialize_lookup
from studytrail.quality.checks import find_orphan_students
from studytrail.quality.expectations import ACCEPTED_VALUES, RANGE_RULES
from studytrail.session import run_concurrently
from studytrail.sources.schemas import LOGS, STUDENT_ACTIVITY_KEY, TIME_COLUMN
from studytrail.sources.tables import Logs
from studytrail.storage.warehouse import Warehouse

OK = "ok"


def with_verdicts(
    logs: Logs, roster: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> Logs:
    """Add a ``verdict`` column holding each row's first failed check, or ``ok``.

    Rows are joined to the small set of orphan students rather than the full roster.
    """
    orphans = find_orphan_students(logs.stacked(), roster).selectExpr(
        "student_id", "true AS _orphan"
    )
    orphans = materialize_lookup(orphans, broadcast_bytes)

    def validate_log(name: str, rows: DataFrame) -> DataFrame:
        is_accepted = all_of(
            col(column).isin(*values)
            for column, values in ACCEPTED_VALUES[name].items()
        )
        limit_expr = RANGE_RULES[name].broken_limit if name in RANGE_RULES else "NULL"
        violations = {
            "null_key": ~all_not_null(*STUDENT_ACTIVITY_KEY),
            "bad_time": col("_time").isNull(),
            "bad_value": ~is_accepted.eqNullSafe(True),
            "out_of_range": expr(limit_expr).isNotNull(),
            "unknown_student": col("_orphan"),
        }
        return (
            rows.join(orphans, "student_id", "left")
            .withColumn("_time", parse_timestamp(TIME_COLUMN[name]))
            .withColumn("verdict", first_match(violations, otherwise=OK))
            .drop("_time", "_orphan")
        )

    return Logs(*(validate_log(name, rows) for name, rows in logs.by_name().items()))


def split_logs(
    warehouse: Warehouse, logs: Logs, roster: DataFrame
) -> tuple[Logs, Logs]:
    """Write valid rows to ``clean`` and invalid rows, with their verdict, to ``quarantine``.

    Returns the clean and quarantined logs as written.
    """
    validated_logs = with_verdicts(logs, roster).by_name()
    is_valid = col("verdict") == OK

    def write_table(target: tuple[str, str]) -> DataFrame:
        layer, name = target
        rows = validated_logs[name]
        layer_rows = (
            rows.where(is_valid).drop("verdict")
            if layer == "clean"
            else rows.where(~is_valid)
        )
        return warehouse.replace_table(layer, name, layer_rows)

    targets = [(layer, name) for layer in ("clean", "quarantine") for name in LOGS]
    written_tables = run_concurrently(warehouse.spark, write_table, targets)
    return Logs(*written_tables[: len(LOGS)]), Logs(*written_tables[len(LOGS) :])
