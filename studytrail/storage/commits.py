"""Commit log metadata files that track a table's data folders and committed writes."""

from __future__ import annotations

import json
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql.types import StructType

from studytrail.storage.folder import HadoopDirectory


class Commit(NamedTuple):
    """A table snapshot after one write. Folders are relative to the table's ``data`` folder."""

    number: int
    label: str | None
    schema: StructType
    buckets: int
    folders: list[str]
    written: list[str]
    """The folders that contain only the rows added by this write."""


class CommitLog:
    """A table's commits, numbered from 1. Lookups never list the commit files."""

    def __init__(self, table: HadoopDirectory) -> None:
        self._table = table
        self._known = 0

    def latest(self) -> Commit | None:
        """Return the latest commit, using exponential search from the last known one."""
        step = 1
        while step:
            if self._table.exists(_commit_path(self._known + step)):
                self._known, step = self._known + step, 2 * step
            else:
                step //= 2
        return self.numbered(self._known)

    def numbered(self, number: int) -> Commit | None:
        """Return the commit with this number, if it exists."""
        if not self._table.exists(_commit_path(number)):
            return None
        fields = json.loads(self._table.read_text(_commit_path(number)))
        return Commit(**fields | {"schema": StructType.fromJson(fields["schema"])})

    def labelled(self, label: str) -> Commit | None:
        """Return the latest commit with this label, if any."""
        numbers = map(int, self._table.names(f"{_label_claims_path(label)}/*"))
        candidates = map(self.numbered, sorted(numbers, reverse=True))
        return next(
            (commit for commit in candidates if commit and commit.label == label), None
        )

    def add(self, commit: Commit) -> None:
        """Record a commit. Its label claim is written first but is valid only once committed."""
        if commit.label is not None:
            self._table.create(f"{_label_claims_path(commit.label)}/{commit.number}")
        fields = commit._asdict() | {"schema": commit.schema.jsonValue()}
        self._table.publish_text(_commit_path(commit.number), json.dumps(fields))


def _commit_path(number: int) -> str:
    return f"commits/{number:010d}.json"


def _label_claims_path(label: str) -> str:
    return f"labels/label-{quote(label, safe='')}"
