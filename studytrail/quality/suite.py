"""Run all data quality tests, producing one result per test and source."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from itertools import chain
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studytrail.quality import checks, expectations
from studytrail.session import run_concurrently
from studytrail.sources.schemas import LOGS, ROSTER, SOURCES
from studytrail.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


class SuiteResult(NamedTuple):
    """The written test results, and whether all tests passed."""

    verdicts: DataFrame
    passed: bool


def run_source_tests(
    warehouse: Warehouse, sources: Mapping[str, DataFrame]
) -> SuiteResult:
    """Test the four sources and write the verdicts to ``quality.source_test_results``.

    The tests that judge each row by itself share one scan of their table. A test that can't even
    run, say because a column is gone, gets the status ``error`` and does not stop the others.
    """

    def count_failures(table: str, tests: Sequence[str]) -> Sequence[int | None]:
        rows = sources[table]
        if tests == ["unique"]:
            return (
                checks.find_duplicate_keys(table, rows)
                .agg(F.sum("repeated_keys"))
                .first()
            )
        if tests == ["relationships"]:
            return (
                checks.find_orphan_students(rows, sources[ROSTER])
                .agg(F.sum("row_count"))
                .first()
            )
        return rows.agg(*map(checks.violation_aggregates(table).get, tests)).first()

    def run_tests(
        table: str, tests: Sequence[str]
    ) -> list[tuple[str, str, int | None, str]]:
        try:
            failure_counts = zip(tests, count_failures(table, tests))
        except (PySparkException, Py4JJavaError):
            if len(tests) > 1:
                return [result for test in tests for result in run_tests(table, [test])]
            _log.exception("test %s could not run on %s", tests[0], table)
            return [(tests[0], table, None, "error")]
        return [
            (test, table, count or 0, "fail" if count else "pass")
            for test, count in failure_counts
        ]

    spark = warehouse.spark
    cases = [
        *((table, ["unique"]) for table in expectations.UNIQUE_KEYS),
        *((table, ["relationships"]) for table in LOGS),
        *((table, list(checks.violation_aggregates(table))) for table in SOURCES),
    ]
    results = list(
        chain.from_iterable(
            run_concurrently(spark, lambda case: run_tests(*case), cases)
        )
    )
    results_df = spark.createDataFrame(
        results, "test_name string, table_name string, failures bigint, status string"
    )
    return SuiteResult(
        warehouse.replace_table("quality", "source_test_results", results_df),
        all(status == "pass" for *_, status in results),
    )
