"""What the jobs compute, stated in plain SQL for DuckDB.

The jobs are shaped by scale: they slice, pre-aggregate and merge. The ``sql`` folder beside each
job says the same thing in the most direct way, for people to read and for the tests to compare
with. A file may use the source tables, and any other file by its name.
"""

from __future__ import annotations

import functools
import re
from pathlib import Path


@functools.cache
def _read_definitions() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in sorted(files)}


def names() -> list[str]:
    """The results that have a definition."""
    return list(_read_definitions())


def build_standalone_sql(name: str) -> str:
    """A definition as one query that needs nothing but the source tables."""
    steps = ",\n".join(
        f"{step} AS (\n{_read_definitions()[step]})"
        for step in _resolve_dependencies(name)
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """``name`` and the definitions it builds on, each after those that it uses."""
    used = re.findall(r"\b(?:FROM|JOIN) (\w+)", _read_definitions()[name])
    earlier = (
        step
        for other in used
        if other in _read_definitions()
        for step in _resolve_dependencies(other)
    )
    return [*dict.fromkeys(earlier), name]
