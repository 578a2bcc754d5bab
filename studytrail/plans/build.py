"""Build warehouse models as a resumable refresh."""

from __future__ import annotations

import functools
import hashlib
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studytrail.operators.skew import UNSLICED, Slicing, infer_slicing
from studytrail.plans import runs
from studytrail.plans.layers import (
    Model,
    all_models,
    bronze_name,
    gold_models,
    select,
    with_upstream,
)
from studytrail.privacy.erased import exclude_erased
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import collect_aggregates, run_concurrently
from studytrail.sources.csv_exports import CsvExports
from studytrail.sources.schemas import LOGS, SOURCES, TABLE_SCHEMAS
from studytrail.sources.tables import table_path
from studytrail.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)

# Layers where loads, checks and other jobs write tables that are not models.
_AUXILIARY_LAYERS = (
    "source",
    "quality",
    "clean",
    "quarantine",
    "history",
    "learning",
    "results",
)


class BuildError(RuntimeError):
    """Raised when a build has failed or skipped models."""


@dataclass
class Build:
    """The result of a build.

    Attributes:
        run_id: The run identifier, recorded on each table the run writes.
        status: The status of each model: ``built``, ``kept`` (reused from an earlier write),
            ``failed``, ``skipped`` (an upstream dependency is incomplete) or ``unselected``.
        errors: The exception raised by each failed model.
        usable: The models available as inputs to others: completed models, and unselected models
            that already exist.
    """

    warehouse: Warehouse
    models: dict[str, Model]
    run_id: str
    status: dict[str, str] = field(default_factory=dict)
    errors: dict[str, Exception] = field(default_factory=dict)
    usable: set[str] = field(default_factory=set)

    def lacking(self) -> dict[str, str]:
        """Return the status of each selected model that failed or was skipped."""
        return {
            name: state
            for name, state in self.status.items()
            if state in ("failed", "skipped")
        }

    def checked(self) -> Build:
        """Return this build, or raise ``BuildError`` if any model failed or was skipped."""
        if self.lacking():
            cause = next(iter(self.errors.values()), None)
            raise BuildError(
                f"run {self.run_id} is not complete: {self.lacking()}"
            ) from cause
        return self

    def relation(self, name: str) -> str:
        """Return the catalog name of a model."""
        return self.warehouse.relation(self.models[name].layer, name)

    def exists(self, name: str) -> bool:
        """Return whether a model is readable, from either this run or an earlier one."""
        model = self.models[name]
        if model.materialized == "table":
            return self.warehouse.table(model.layer, name).exists()
        # A view with the same name but a different input was published by another job.
        has_input = self.relation(model.inputs[0]) in self.warehouse.view_query(
            model.layer, name
        )
        return has_input and all(map(self.exists, model.inputs))

    def read(self, name: str) -> DataFrame:
        """Read a model from its table or published view."""
        model = self.models[name]
        if model.materialized == "table":
            return self.warehouse.table(model.layer, name).read()
        return self.warehouse.spark.table(self.relation(name))

    @functools.cached_property
    def slicing(self) -> Slicing:
        """The hot-key slicing inferred from this run's bronze logs."""
        bronze_logs = (name for name in map(bronze_name, LOGS) if name in self.usable)
        return infer_slicing(*map(self.read, bronze_logs))

    def inventory(self) -> DataFrame:
        """Return each model's layer, materialization, status and row count (null if missing)."""
        spark = self.warehouse.spark

        def build_count_query(name: str) -> DataFrame | None:
            return self.read(name).groupBy().count() if self.exists(name) else None

        count_queries = zip(
            self.models, run_concurrently(spark, build_count_query, self.models)
        )
        counts = collect_aggregates(
            {name: df for name, df in count_queries if df is not None}
        )

        def describe(model: Model) -> tuple:
            (row_count,) = counts.get(model.name, [None])
            return (
                model.name,
                model.layer,
                model.materialized,
                self.status[model.name],
                row_count,
            )

        return spark.createDataFrame(
            list(map(describe, self.models.values())),
            "model string, layer string, materialized string, status string, row_count bigint",
        )


def build(
    warehouse: Warehouse,
    inputs: Mapping[str, DataFrame],
    models: Sequence[Model] | None = None,
    run_id: str | None = None,
    selected: Collection[str] | None = None,
) -> Build:
    """Build the ``selected`` subset of ``models`` (all by default) from ``inputs``.

    If a model fails, the error is recorded, its downstream models are skipped, and the rest
    continue. Unselected models are reused as is, as is the bronze table of any source omitted from
    ``inputs``. Erased students are filtered out of new bronze tables.

    If the last run at this location didn't finish, it is resumed: tables it already wrote are
    reused unless an upstream dependency has changed. Pass a new ``run_id`` to start from scratch.
    """
    models = all_models() if models is None else models
    run = Build(
        warehouse, {m.name: m for m in models}, runs.begin_run(warehouse, run_id)
    )
    _log.info("starting run %s", run.run_id)
    for model in models:
        if selected is not None and model.name not in selected:
            run.status[model.name] = "unselected"
            _try_reuse_model(run, model)
        elif model.layer == "bronze" and model.inputs[0] not in inputs:
            run.status[model.name] = (
                "kept" if _try_reuse_model(run, model) else "skipped"
            )

    def is_ready(model: Model) -> bool:
        is_pending = model.name not in run.status
        return is_pending and all(
            name in inputs or name in run.usable for name in model.inputs
        )

    def try_build(model: Model) -> None:
        try:
            run.status[model.name] = _build_model(run, model, inputs)
            run.usable.add(model.name)
        except Exception as error:
            _log.error("%s failed: %s", model.name, str(error).partition("\n")[0])
            run.status[model.name], run.errors[model.name] = "failed", error

    while ready := list(filter(is_ready, models)):
        # A model waits for all its transitive dependencies, even through unselected models.
        blocked = {
            name
            for m in ready
            for name in select(models, [m.name], downstream=True)[1:]
        }
        run_concurrently(
            warehouse.spark, try_build, [m for m in ready if m.name not in blocked]
        )
        run.usable -= set(select(models, run.errors, downstream=True))
    for name in run.models.keys() - run.status.keys():
        _log.warning("%s was skipped", name)
        run.status[name] = "skipped"
    if not run.lacking():
        runs.finish_run(warehouse)
    return run


def _build_model(run: Build, model: Model, inputs: Mapping[str, DataFrame]) -> str:
    warehouse = run.warehouse
    if model.materialized == "view":
        _publish_view(run, model)
        return "built"
    label = _label(run, model)
    if warehouse.table(model.layer, model.name).has(label):
        warehouse.publish_table(model.layer, model.name)
        return "kept"
    impl = model.shortcut.model if _can_use_fast_path(run, model) else model
    df = impl.define(
        *(inputs[name] if name in inputs else run.read(name) for name in impl.inputs)
    )
    if model.layer == "bronze":
        df = exclude_erased(warehouse, df)
    warehouse.replace_table(model.layer, model.name, df, label)
    return "built"


def _publish_view(run: Build, view: Model) -> None:
    query = view.query(run.relation, run.slicing if view.sliced else UNSLICED)
    run.warehouse.publish_view(view.layer, view.name, query)


def _can_use_fast_path(run: Build, model: Model) -> bool:
    """Return whether this run built every view the fast path bypasses, with the expected SQL."""
    return model.shortcut is not None and all(
        run.status.get(view.name) == "built"
        and run.models[view.name].query() == view.query()
        for view in model.shortcut.stands_for
    )


def _label(run: Build, model: Model) -> str:
    """Return a table's write label: the run id plus, except in bronze, a hash of its lineage."""
    if model.layer == "bronze":
        return run.run_id

    def get_version(name: str) -> object:
        dep = run.models[name]
        is_view = dep.materialized == "view"
        return (
            dep.query() if is_view else run.warehouse.table(dep.layer, name).folders()
        )

    upstream = select(list(run.models.values()), [model.name], upstream=True)[:-1]
    lineage = repr([model.rules, *map(get_version, upstream)])
    return f"{run.run_id}-{hashlib.sha256(lineage.encode()).hexdigest()[:16]}"


def _try_reuse_model(run: Build, model: Model) -> bool:
    """Reuse a model from an earlier run if possible; a new session must register it again."""
    if model.materialized == "table":
        if not run.exists(model.name):
            return False
        run.warehouse.publish_table(model.layer, model.name)
    elif not run.exists(model.name):
        if not run.usable.issuperset(model.inputs):
            return False
        _publish_view(run, model)
    run.usable.add(model.name)
    return True


def register_warehouse(warehouse: Warehouse, rules: Rules = DEFAULT_RULES) -> set[str]:
    """Register all models, loaded tables, job results and incremental tables in the SQL catalog.

    Intended for sessions without a metastore. Pass the same ``rules`` that the build used. Returns
    the names of the models that were found.
    """
    for layer in _AUXILIARY_LAYERS:
        for name in warehouse.table_names(layer):
            warehouse.publish_table(layer, name)
    warehouse.publish_kept()
    run = Build(
        warehouse, {model.name: model for model in all_models(rules)}, run_id=""
    )
    for model in run.models.values():
        if model.materialized == "table":
            _try_reuse_model(run, model)
        elif run.usable.issuperset(model.inputs):
            _publish_view(run, model)
            run.usable.add(model.name)
    return run.usable


def bronze_folders(warehouse: Warehouse) -> list[str]:
    """Return the data folders of the current bronze tables."""
    tables = (warehouse.table("bronze", bronze_name(source)) for source in SOURCES)
    return [folder for table in tables if table.exists() for folder in table.folders()]


def build_marts(
    warehouse: Warehouse, sources: Mapping[str, DataFrame], rules: Rules = DEFAULT_RULES
) -> Build:
    """Build only the gold marts, from static sources that need no bronze snapshot."""
    bronze_inputs = {
        bronze_name(name): exclude_erased(warehouse, df) for name, df in sources.items()
    }
    models = [
        model.shortcut.model if model.shortcut else model
        for model in gold_models(rules)
    ]
    return build(warehouse, bronze_inputs, models, runs.new_run_id())


def load_sources(
    warehouse: Warehouse,
    folder: str,
    flat: bool = False,
    names: Sequence[str] = SOURCES,
) -> dict[str, DataFrame]:
    """Load the named sources from a folder of CSV exports and return the written tables.

    Files that fail to load contribute no rows; see ``quality.csv_load_report`` for the errors.
    """
    exports = CsvExports.find(warehouse.spark, folder, flat)
    sources = exports.load(warehouse, names)
    if failed_count := exports.report().where(col("status") == "failed").count():
        report_table = warehouse.relation("quality", "csv_load_report")
        _log.warning("%d files failed to load, see %s", failed_count, report_table)
    return sources


def build_from_csv(
    warehouse: Warehouse,
    folder: str,
    models: Sequence[Model] | None = None,
    run_id: str | None = None,
    selected: Collection[str] | None = None,
    flat: bool = False,
) -> Build:
    """Run the pipeline from a folder of CSV exports to the marts, or to the ``selected`` models.

    Only sources that this run has not yet written to bronze are loaded.
    """
    models = all_models() if models is None else models
    run_id = runs.begin_run(warehouse, run_id)
    pending_sources = [
        model.inputs[0]
        for model in models
        if model.layer == "bronze"
        and (selected is None or model.name in selected)
        and not warehouse.table("bronze", model.name).has(run_id)
    ]
    sources = (
        load_sources(warehouse, folder, flat, pending_sources)
        if pending_sources
        else {}
    )
    return build(warehouse, sources, models, run_id, selected)


def publish_live_view(
    warehouse: Warehouse, data_dir: str, name: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Publish a silver view and its upstream views over the source files, without copying data.

    The files are registered in a separate ``files`` layer so that loads cannot repoint the views.
    """
    models = with_upstream([name], rules)
    relations = {
        model.name: warehouse.publish_folder(
            "files", source, table_path(data_dir, source), TABLE_SCHEMAS[source]
        )
        for model in models
        if model.layer == "bronze"
        for source in model.inputs
    }
    views = [model for model in models if model.materialized == "view"]
    source_dfs = map(warehouse.spark.table, relations.values())
    slicing = (
        infer_slicing(*source_dfs) if any(view.sliced for view in views) else UNSLICED
    )
    for view in views:
        query = view.query(relations.get, slicing)
        relations[view.name] = warehouse.publish_view(view.layer, view.name, query)
    return warehouse.spark.table(relations[name])
