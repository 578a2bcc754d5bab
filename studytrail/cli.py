"""CLI to load and test sources, build and query the warehouse, and run batch or streaming jobs."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from studytrail import catalog
from studytrail.functions.sql import text_literal
from studytrail.plans.build import (
    register_warehouse,
    bronze_folders,
    build,
    build_from_csv,
    load_sources,
)
from studytrail.plans.layers import all_models, select
from studytrail.plans.runs import new_run_id
from studytrail.privacy.erasure import erase_students
from studytrail.quality.suite import run_source_tests
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import tune_shuffle_partitions, start_session
from studytrail.sources.csv_exports import CsvExports
from studytrail.sources.schemas import SOURCES
from studytrail.sources.tables import read_sources
from studytrail.storage.warehouse import Warehouse
from studytrail.streaming.csv_ingest import open_csv_ingest
from studytrail.streaming.live_table import stream_logs
from studytrail.streaming.tables import LIVE_TABLES, open_live_table

_MAX_DISPLAY_ROWS = 20

_TABLES_OPTION = {
    "metavar": "FOLDER",
    "help": "holds one NAME.parquet per source table",
}
_EXPORTS_OPTION = {
    "metavar": "FOLDER",
    "help": "holds one subfolder of CSV files per school",
}
_SHARED_OPTIONS = {
    "--output": {"required": True, "help": "where the tables are kept"},
    "--namespace": {
        "nargs": 2,
        "action": "append",
        "metavar": ("LAYER", "NAME"),
        "help": "publish a layer under another name",
    },
    "--flat": {
        "action": "store_true",
        "help": "the CSV files lie right in the exports folder",
    },
    "--prompt-types": {"nargs": "+", "default": DEFAULT_RULES.prompt_types},
    "--horizon-days": {"type": int, "default": DEFAULT_RULES.horizon_days},
    "--every": {"help": 'like "1 minute"; without it, stop once caught up'},
    "--grade": {"type": int, "default": DEFAULT_RULES.report_grade},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("studytrail").setLevel(logging.INFO)
    return 0 if options.command(options) else 1


def _list(_options: argparse.Namespace) -> bool:
    """List the available jobs and their descriptions."""
    for area in catalog.AREAS:
        print(f"{area}:")
        for name, job in catalog.jobs_in(area).items():
            print(f"  {name:36}{catalog.purpose(job)}")
    return True


def _load(options: argparse.Namespace) -> bool:
    """Load CSV exports into one source table per file name."""
    warehouse = _open_warehouse(options)
    exports = CsvExports.find(warehouse.spark, options.exports, flat=options.flat)
    exports.load(warehouse)
    report = exports.report()
    report.groupBy("status").count().show()
    failed = report.where("status = 'failed'").select("path", "problem")
    failed.show(_MAX_DISPLAY_ROWS, truncate=False)
    return failed.isEmpty()


def _test(options: argparse.Namespace) -> bool:
    """Run data quality tests on the four source tables."""
    warehouse = _open_warehouse(options)
    result = run_source_tests(warehouse, _load_sources(warehouse, options))
    result.verdicts.orderBy("test_name", "table_name").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return result.passed


def _build(options: argparse.Namespace) -> bool:
    """Refresh the bronze, silver and gold models."""
    warehouse = _open_warehouse(options)
    rules = _rules(options)
    models, selected = all_models(rules), None
    if options.select:
        selected = select(
            models, options.select, not options.downstream, options.downstream
        )
    run_id = new_run_id() if options.fresh else options.run_id
    if options.exports:
        run = build_from_csv(
            warehouse, options.exports, models, run_id, selected, options.flat
        )
    else:
        sources = {} if options.from_bronze else _load_sources(warehouse, options)
        run = build(warehouse, sources, models, run_id, selected)
    for name in selected or run.models:
        print(f"{run.status[name]:8}{run.relation(name)}")
    return not run.lacking()


def _erase(options: argparse.Namespace) -> bool:
    """Delete students who requested erasure from the sources, models and other tables."""
    warehouse = _open_warehouse(options)
    requests = warehouse.spark.read.parquet(options.requests)
    report, remaining = erase_students(warehouse, requests, _rules(options))
    report.show(_MAX_DISPLAY_ROWS, truncate=False)
    return not remaining


def _sql(options: argparse.Namespace) -> bool:
    """Query the models, live tables, loaded tables and job results written by earlier commands."""
    warehouse = _open_warehouse(options)
    register_warehouse(warehouse, _rules(options))
    warehouse.spark.sql(options.query).show(options.rows, truncate=False)
    return True


def _run(options: argparse.Namespace) -> bool:
    """Run a job and save its result as a table in the results namespace."""
    warehouse = _open_warehouse(options)
    job = catalog.all_jobs()[options.job]
    job_kwargs = {"output": options.output} if catalog.writes_tables(job) else {}
    result_df = job(warehouse.spark, options.tables, **job_kwargs)
    warehouse.replace_table("results", options.job, result_df).show(_MAX_DISPLAY_ROWS)
    return True


def _stream(options: argparse.Namespace) -> bool:
    """Update a live table by streaming log files from an inbox directory."""
    live_table = open_live_table(_open_warehouse(options), options.table)
    logs = stream_logs(live_table.spark, options.inbox, options.files_per_batch)
    live_table.start(logs, options.every).awaitTermination()
    return True


def _watch(options: argparse.Namespace) -> bool:
    """Ingest a source's CSV files into bronze as they arrive, each exactly once."""
    ingest = open_csv_ingest(_open_warehouse(options), options.source)
    query = ingest.start(options.exports, options.every)
    if options.every:
        interval = ingest.spark.sql(
            f"SELECT INTERVAL {text_literal(options.every)}"
        ).first()[0]
        while not query.awaitTermination(interval.total_seconds()):
            ingest.announce()
    query.awaitTermination()
    return True


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    spark = start_session()
    warehouse = Warehouse(spark, options.output, dict(options.namespace))
    if input_dir := options.tables or options.exports:
        tune_shuffle_partitions(spark, input_dir)
    elif options.from_bronze:
        tune_shuffle_partitions(spark, *bronze_folders(warehouse))
    return warehouse


def _load_sources(
    warehouse: Warehouse, options: argparse.Namespace
) -> dict[str, DataFrame]:
    if options.exports:
        return load_sources(warehouse, options.exports, options.flat)
    return read_sources(warehouse.spark, options.tables)


def _rules(options: argparse.Namespace) -> Rules:
    return Rules(
        prompt_types=tuple(options.prompt_types),
        horizon_days=options.horizon_days,
        report_grade=options.grade,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="studytrail", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], bool], *shared_flags: str
    ):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(
            command=handler, namespace=[], tables=None, exports=None, from_bronze=False
        )
        for flag in shared_flags:
            subparser.add_argument(flag, **_SHARED_OPTIONS[flag])
        return subparser

    warehouse_flags = ("--output", "--namespace")
    rule_flags = ("--prompt-types", "--horizon-days", "--grade")
    add_command("list", _list)
    add_command("load", _load, *warehouse_flags, "--flat").add_argument(
        "--exports", required=True, **_EXPORTS_OPTION
    )

    def add_source_options(subparser: argparse.ArgumentParser):
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument("--tables", **_TABLES_OPTION)
        source_group.add_argument("--exports", **_EXPORTS_OPTION)
        return source_group

    add_source_options(add_command("test", _test, *warehouse_flags, "--flat"))

    build_parser = add_command("build", _build, *warehouse_flags, "--flat", *rule_flags)
    add_source_options(build_parser).add_argument(
        "--from-bronze",
        action="store_true",
        help="start from the copies of an earlier build",
    )
    model_names = [model.name for model in all_models()]
    build_parser.add_argument(
        "--select",
        nargs="+",
        choices=model_names,
        metavar="MODEL",
        help="only these and what they read",
    )
    build_parser.add_argument(
        "--downstream",
        action="store_true",
        help="with what they feed instead of what they read",
    )
    resume_group = build_parser.add_mutually_exclusive_group()
    resume_group.add_argument(
        "--fresh", action="store_true", help="don't resume an unfinished run"
    )
    resume_group.add_argument(
        "--run-id", help="names the run; give it again to go on with the run"
    )

    erase_parser = add_command("erase", _erase, *warehouse_flags, *rule_flags)
    erase_parser.set_defaults(from_bronze=True)
    erase_parser.add_argument(
        "--requests", required=True, help="a Parquet table with a student_id column"
    )

    sql_parser = add_command("sql", _sql, *warehouse_flags, *rule_flags)
    sql_parser.set_defaults(from_bronze=True)
    sql_parser.add_argument("query")
    sql_parser.add_argument(
        "--rows", type=int, default=_MAX_DISPLAY_ROWS, help="how many rows to show"
    )

    run_parser = add_command("run", _run, "--output")
    run_parser.add_argument("job", choices=catalog.all_jobs(), metavar="JOB")
    run_parser.add_argument("--tables", required=True, **_TABLES_OPTION)

    stream_parser = add_command("stream", _stream, "--output", "--every")
    stream_parser.add_argument("table", choices=LIVE_TABLES)
    stream_parser.add_argument(
        "--inbox", required=True, help="Parquet files arrive in LOG/DELIVERY/ here"
    )
    stream_parser.add_argument("--files-per-batch", type=int)

    watch_parser = add_command("watch", _watch, "--output", "--every")
    watch_parser.add_argument("source", choices=SOURCES)
    watch_parser.add_argument("--exports", required=True, **_EXPORTS_OPTION)
    return parser
