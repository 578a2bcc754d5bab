"""Definitions of the fourteen warehouse models and their dependencies."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from studytrail.models import attribution, marts, pairs, viewing
from studytrail.models.assessments import assessment_signals
from studytrail.operators.skew import UNSLICED, Slicing
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.schemas import (
    ASSESSMENTS,
    LOGS,
    MESSAGES,
    ROSTER,
    SOURCES,
    VIDEO,
)
from studytrail.sources.tables import Logs

WINDOWS = "silver_activity_windows"
SPINE = "silver_activity_spine"
MESSAGE_SIGNALS = "silver_activity_message_signals"
VIDEO_EVENTS = "silver_video_events"
ASSESSMENT_EVENTS = "silver_assessment_events"
VIDEO_SIGNALS = "silver_activity_video_signals"
ASSESSMENT_SIGNALS = "silver_activity_assessment_signals"
ENGAGEMENT = "gold_activity_engagement"
FUNNEL = "gold_activity_funnel"
CUMULATIVE = "gold_cumulative_engagement"


@dataclass(frozen=True)
class Model:
    """A table or view in the warehouse.

    ``define`` takes one argument per input. For a table, it takes DataFrames and returns a
    DataFrame; for a view, it takes catalog names and returns a SQL query. A ``sliced`` view splits
    hot keys into time slices, so its ``define`` also takes a ``slicing`` argument.
    """

    name: str
    layer: str
    materialized: str
    inputs: tuple[str, ...]
    define: Callable[..., DataFrame | str]
    sliced: bool = False
    rules: Rules | None = None
    shortcut: FastPath | None = None

    def query(
        self, resolve: Callable[[str], str] = str, slicing: Slicing = UNSLICED
    ) -> str:
        """Return a view's SQL, using ``resolve`` to map each input to its catalog name."""
        kwargs = {"slicing": slicing} if self.sliced else {}
        return self.define(*map(resolve, self.inputs), **kwargs)


class FastPath(NamedTuple):
    """A cheaper way to compute a table, valid only while the views it bypasses are unchanged."""

    model: Model
    stands_for: Sequence[Model]


def bronze_name(source: str) -> str:
    """Return the bronze table name for a source."""
    return f"bronze_{source}"


def bronze_models() -> list[Model]:
    """Return the bronze models: source snapshots that give downstream models stable inputs."""
    return [
        Model(bronze_name(source), "bronze", "table", (source,), lambda df: df)
        for source in SOURCES
    ]


def silver_models(rules: Rules = DEFAULT_RULES) -> list[Model]:
    """Return the silver views: activity windows, attributed events and student-activity signals."""
    messages, video, assessments = map(bronze_name, (MESSAGES, VIDEO, ASSESSMENTS))

    def view(
        name: str, query: Callable[..., str], *inputs: str, sliced: bool = True
    ) -> Model:
        return Model(name, "silver", "view", inputs, query, sliced)

    return [
        view(WINDOWS, partial(attribution.activity_windows.sql, rules=rules), messages),
        view(
            SPINE, pairs.activity_spine.sql, messages, video, assessments, sliced=False
        ),
        view(MESSAGE_SIGNALS, pairs.message_signals.sql, messages, sliced=False),
        view(VIDEO_EVENTS, attribution.video_events.sql, video, WINDOWS),
        view(
            ASSESSMENT_EVENTS, attribution.assessment_events.sql, assessments, WINDOWS
        ),
        view(VIDEO_SIGNALS, viewing.video_signals.sql, VIDEO_EVENTS),
        view(
            ASSESSMENT_SIGNALS, assessment_signals.sql, ASSESSMENT_EVENTS, sliced=False
        ),
    ]


def gold_models(rules: Rules = DEFAULT_RULES) -> list[Model]:
    """Return the three gold marts.

    The engagement mart joins the silver views. As long as those keep their default definitions, it
    can instead be computed from bronze in one pass, skipping deduplication and sessionization.
    """

    def table(name: str, transform: Callable[..., DataFrame], *inputs: str) -> Model:
        return Model(
            name, "gold", "table", inputs, partial(transform, rules=rules), rules=rules
        )

    def from_bronze(*logs: DataFrame, rules: Rules) -> DataFrame:
        return marts.activity_engagement(Logs(*logs), rules)

    fast_path = FastPath(
        table(ENGAGEMENT, from_bronze, *map(bronze_name, LOGS)), silver_models(rules)
    )
    signals = (MESSAGE_SIGNALS, VIDEO_SIGNALS, ASSESSMENT_SIGNALS)
    return [
        replace(
            table(ENGAGEMENT, marts.engagement_from_silver, SPINE, *signals),
            shortcut=fast_path,
        ),
        table(FUNNEL, marts.activity_funnel, ENGAGEMENT),
        table(CUMULATIVE, marts.cumulative_engagement, bronze_name(ROSTER), ENGAGEMENT),
    ]


def all_models(rules: Rules = DEFAULT_RULES) -> list[Model]:
    """Return all models in topological order."""
    return [*bronze_models(), *silver_models(rules), *gold_models(rules)]


def select(
    models: Sequence[Model],
    names: Iterable[str],
    upstream: bool = False,
    downstream: bool = False,
) -> list[str]:
    """Return ``names``, optionally with upstream or downstream model names, in ``models`` order."""
    upstream_names = set(names)
    downstream_names = upstream_names.copy()
    if unknown := upstream_names - {model.name for model in models}:
        raise ValueError(f"there is no model named {min(unknown)}")
    for model in reversed(models):
        if upstream and model.name in upstream_names:
            upstream_names.update(model.inputs)
    for model in models:
        if downstream and downstream_names.intersection(model.inputs):
            downstream_names.add(model.name)
    return [
        model.name
        for model in models
        if model.name in upstream_names | downstream_names
    ]


def with_upstream(names: Iterable[str], rules: Rules = DEFAULT_RULES) -> list[Model]:
    """Return the named models and their transitive dependencies in topological order."""
    models = all_models(rules)
    selected = select(models, names, upstream=True)
    return [model for model in models if model.name in selected]


def override_model(models: Sequence[Model], name: str, define: Callable) -> list[Model]:
    """Return ``models`` with the named model's ``define`` replaced and its fast path removed."""
    return [
        replace(model, define=define, shortcut=None) if model.name == name else model
        for model in models
    ]
