"""Manage folders and small files on the cluster's configured file system."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Folders created by this process. Nothing else is ever deleted.
_OWN_FOLDERS: set[str] = set()


class HadoopDirectory:
    """A folder accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location: str = self._files.makeQualified(hadoop_path).toString()

    def subfolder(self, name: str) -> HadoopDirectory:
        """Return a handle to a subfolder, which need not exist."""
        child = copy.copy(self)
        child.location = f"{self.location}/{name}"
        return child

    def create(self, name: str = ".") -> None:
        """Create the folder, or a subfolder, if it doesn't exist."""
        self._files.mkdirs(self._child(name))

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or ()
        return [match.getPath().getName() for match in matches]

    def locations(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern."""
        matches = self._files.globStatus(self._child(pattern)) or ()
        return [match.getPath().toString() for match in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name that matches a glob pattern, if any."""
        matches = self._files.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically, so readers never see a partial write."""
        staging_name = f"draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._child(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._move_into_place(staging_name, name)

    def publish_folder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Create a subfolder if missing. It becomes visible only after ``write_fn`` completes."""
        if not self.exists(name):
            self.replace_folder(name, write_fn)

    def replace_folder(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Stage a subfolder with ``write_fn``, then move it into place, replacing any existing one.

        The old subfolder is deleted if this process created it, or else moved under ``superseded``.
        """
        staging_name = f"draft-{uuid.uuid4().hex}"
        write_fn(f"{self.location}/{staging_name}")
        self.remove_own(name)
        if self.exists(name):
            self._move_into_place(name, f"superseded/{uuid.uuid4().hex}")
        self._move_into_place(staging_name, name)
        _OWN_FOLDERS.add(f"{self.location}/{name}")

    def new_subfolder(self, prefix: str = "") -> str:
        """Create a randomly named subfolder and return its name."""
        name = prefix + uuid.uuid4().hex
        self.create(name)
        _OWN_FOLDERS.add(f"{self.location}/{name}")
        return name

    def remove_own(self, name: str) -> None:
        """Delete a subfolder, or a path inside it, only if this process created the subfolder."""
        if f"{self.location}/{name.partition('/')[0]}" in _OWN_FOLDERS:
            self._files.delete(self._child(name), True)
            _OWN_FOLDERS.discard(f"{self.location}/{name}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subfolder and delete it when the context exits."""
        name = self.new_subfolder("temporary-")
        try:
            yield f"{self.location}/{name}"
        finally:
            self.remove_own(name)

    def subfolder_until_exit(self) -> str:
        """Create a randomly named subfolder that is deleted when the application exits."""
        name = self.new_subfolder("temporary-")
        self._files.deleteOnExit(self._child(name))
        return f"{self.location}/{name}"

    def size(self, name: str) -> int:
        """Return the size of a subfolder in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def _move_into_place(self, src_name: str, dst_name: str) -> None:
        dst_path = self._child(dst_name)
        self._files.mkdirs(dst_path.getParent())
        if self._files.exists(dst_path) or not self._files.rename(
            self._child(src_name), dst_path
        ):
            raise OSError(f"could not create {self.location}/{dst_name}")

    def _child(self, name: str):
        return self._new_path(f"{self.location}/{name}")
