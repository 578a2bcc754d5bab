"""Versioned Parquet tables with atomic, idempotent writes."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, pmod, xxhash64
from pyspark.sql.types import StructType

from studytrail.operators.joins import null_safe_join, null_safe_merge_join
from studytrail.operators.lookups import BROADCAST_BYTES, estimate_broadcast_size
from studytrail.session import TABLE_BUCKETS, scoped_materializer
from studytrail.storage.commits import Commit, CommitLog
from studytrail.storage.folder import HadoopDirectory

_DEFAULT_BUCKETS = 8

# Appending to a bucket that already has this many folders compacts it into one.
_MOST_FOLDERS_PER_BUCKET = 32

# Files below this average size are compacted when their bucket is rewritten.
_SMALL_FILE_BYTES = 2**19


class VersionedTable:
    """A table backed by immutable Parquet folders and a commit log.

    Each write creates a new folder and then adds a commit listing the folders that make up the
    table. An interrupted write leaves no commit, so readers never see it. A write may carry a
    ``label``, such as a batch ID, as an idempotency key: if the label is already committed, the
    write is a no-op, which makes retries and replays safe. Concurrent writers are not supported.

    A table with a ``key`` or a ``bucket_by`` expression is hash-partitioned on that expression,
    which defaults to the first key column. Lookups read, and upserts rewrite, only the affected
    buckets.

    The previous version stays readable. Older folders are deleted if the current run created
    them; those from earlier runs are listed by ``unused_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        bucket_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.key = list(key)
        self.admit: Callable[[DataFrame], DataFrame] = lambda df: df
        self.after_commit: Callable[[], object] = lambda: None
        self._bucket_by = bucket_by or next(iter(key), None)
        self._root = HadoopDirectory(spark, path)
        self._commits = CommitLog(self._root)
        self._data = self._root.subfolder("data")

    @property
    def location(self) -> str:
        """The table's root folder."""
        return self._root.location

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._commits.latest() is not None

    def has(self, label: str | None) -> bool:
        """Return whether a write with this label has been committed."""
        return label is not None and self._commits.labelled(label) is not None

    def last_label(self) -> str | None:
        """Return the label of the latest commit, if any."""
        latest = self._commits.latest()
        return latest and latest.label

    def folders(self) -> list[str]:
        """Return the paths of the current version's folders, readable as plain Parquet."""
        return self._locations(self._latest().folders)

    def size(self) -> int:
        """Return the total size of the current ``folders`` in bytes."""
        return sum(map(self._data.size, self._latest().folders))

    def schema(self) -> StructType:
        """Return the current schema."""
        return self._latest().schema

    def has_buckets(self) -> bool:
        """Return whether the current version is partitioned into buckets."""
        return any(map(_parse_bucket, self._latest().folders))

    def pattern(self) -> str:
        """Return a single glob pattern matching all current ``folders``."""
        latest = self._latest()
        names = latest.folders or latest.written
        return f"{self._data.location}/" + (
            f"{{{','.join(names)}}}" if names[1:] else names[0]
        )

    def read(self) -> DataFrame:
        """Read the current version. The returned DataFrame is unaffected by the next write."""
        latest = self._latest()
        return self._scan(latest.schema, latest.folders)

    def written_by(self, label: str) -> DataFrame:
        """Read only the rows added by commit ``label``, which must be one of the last two."""
        commit = self._commits.labelled(label)
        return self._scan(commit.schema, commit.written)

    def read_keys_of(
        self, lookup_df: DataFrame, keys: Sequence[str], *, is_grouped: bool = False
    ) -> DataFrame:
        """Read the current rows whose ``keys`` match a row in ``lookup_df``.

        ``keys`` must determine the bucket. ``lookup_df`` is evaluated once to estimate its size,
        and again on each use of the result. Set ``is_grouped`` if it already has one row per key
        to skip the deduplication shuffle.
        """
        keys_df = lookup_df.select(*keys)
        return self._look_up(keys_df if is_grouped else keys_df.distinct(), keys)

    def read_since(
        self,
        changes_df: DataFrame,
        since_col: str,
        time_col: str,
        *,
        is_grouped: bool = False,
    ) -> DataFrame:
        """Read each changed student's rows with ``time_col`` >= their earliest ``since_col``.

        Set ``is_grouped`` if ``changes_df`` already has one row per student.
        """
        if not is_grouped:
            changes_df = changes_df.groupBy("student_id").agg(
                F.min(since_col).alias(since_col)
            )
        cutoffs_df = changes_df.select("student_id", col(since_col).alias("_since"))
        matched_df = self._look_up(cutoffs_df, ["student_id"])
        return matched_df.where(col(time_col) >= col("_since")).drop("_since")

    def replace(self, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``."""
        if self.has(label):
            return
        base = self._commits.latest()
        num_buckets = int(self.spark.conf.get(TABLE_BUCKETS, str(_DEFAULT_BUCKETS)))
        written = self._write(self.admit(df), num_buckets)
        version = base.number + 1 if base else 1
        self._commit(
            Commit(
                version, label, df.schema, num_buckets, self._filled(written), written
            )
        )

    def restate(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, keeping the latest label, schema and bucket count."""
        base = self._latest()
        written = self._write(df, base.buckets)
        folders = self._filled(written)
        self._commit(
            base._replace(number=base.number + 1, folders=folders, written=written)
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append ``df``, adding any new columns to the table schema."""
        if self.key:
            raise ValueError("a table with a key takes upserts, not appends")
        self._add(df, label)

    def upsert(
        self, df: DataFrame, label: str | None = None, is_update: Column | None = None
    ) -> None:
        """Upsert ``df``, which must have unique keys. Key comparison is null-safe.

        A caller that knows which keys already exist can skip the lookup by passing ``is_update``,
        a condition that must be true for every row with an existing key.
        """
        if not self.key:
            raise ValueError("only a table with a key takes upserts")
        self._add(df, label, is_update)

    def unused_folders(self, keep_previous: bool = True) -> list[str]:
        """List the folders a retention job may delete while the table has no readers or writers."""
        return self._locations(self._unused(self._stored(), keep_previous))

    def forget_history(self) -> list[str]:
        """Delete the folders created by this run that the latest commit no longer references.

        Returns the unreferenced folders left by earlier runs.
        """
        for name in self._unused(self._stored(), keep_previous=False):
            self._data.remove_own(name)
        return self.unused_folders(keep_previous=False)

    def _add(
        self, df: DataFrame, label: str | None, is_update: Column | None = None
    ) -> None:
        if self.has(label):
            return
        if (base := self._commits.latest()) is None:
            return self.replace(df, label)
        written = self._write(self.admit(df), base.buckets)
        old_schema = base.schema
        schema = StructType(
            [*old_schema, *(f for f in df.schema if f.name not in old_schema.names)]
        )
        folder_counts = Counter(map(_parse_bucket, base.folders))
        limit = 1 if self.key else _MOST_FOLDERS_PER_BUCKET
        to_rewrite = {
            b for b in map(_parse_bucket, written) if b and folder_counts[b] >= limit
        }
        folders = [
            name
            for name in base.folders + written
            if _parse_bucket(name) not in to_rewrite
        ]
        if to_rewrite:
            target_df, new_df = (
                self._scan(
                    schema,
                    (name for name in names if _parse_bucket(name) in to_rewrite),
                )
                for names in (base.folders, written)
            )
            size = sum(
                self._data.size(n)
                for n in base.folders
                if _parse_bucket(n) in to_rewrite
            )
            if self.key and size >= _SMALL_FILE_BYTES * len(target_df.inputFiles()):
                folders += self._copy_forward(base, written, schema, is_update)
                folders += [
                    name for name in written if _parse_bucket(name) in to_rewrite
                ]
            else:
                if self.key:
                    target_df = null_safe_join(
                        target_df, new_df.select(self.key), self.key, "left_anti"
                    )
                folders += self._write(target_df.union(new_df), base.buckets)
        non_empty = self._filled(folders)
        for empty_folder in set(folders) - {*non_empty, *written}:
            self._data.remove_own(empty_folder)
        self._commit(
            Commit(base.number + 1, label, schema, base.buckets, non_empty, written)
        )

    def _copy_forward(
        self,
        base: Commit,
        written: list[str],
        schema: StructType,
        is_update: Column | None,
    ) -> list[str]:
        """Rewrite the existing buckets affected by an upsert, dropping the rows it replaces.

        Candidate update keys come from ``is_update`` or from matching hashes of the existing keys.
        If they can be broadcast, all at once or per bucket, the existing rows are copied without
        a shuffle. The new rows stay in the ``written`` folders, alongside the copy.
        """

        def read_old_and_new(buckets: Collection[str]) -> list[DataFrame]:
            groups = (base.folders, written)
            return [
                self._scan(schema, (n for n in g if _parse_bucket(n) in buckets))
                for g in groups
            ]

        affected = set(map(_parse_bucket, written)) & set(
            map(_parse_bucket, base.folders)
        )
        bucket = self._bucket(base.buckets)
        target_df, new_df = read_old_and_new(affected)
        key_hash = xxhash64(*self.key).alias("_mark")
        key_and_bucket = [*self.key, bucket.cast("string").alias("_bucket")]
        if is_update is None:
            hashed_df = new_df.select(*key_and_bucket, key_hash)
            matched_df = hashed_df.join(
                target_df.select(key_hash).hint("merge"), "_mark", "left_semi"
            ).drop("_mark")
        else:
            matched_df = new_df.where(is_update).select(key_and_bucket)
        with scoped_materializer(self.spark) as materialize:
            keys_df = materialize(matched_df)
            sizes = dict(
                keys_df.groupBy("_bucket")
                .agg(estimate_broadcast_size(keys_df))
                .collect()
            ).values()
            if max(sizes, default=0) > BROADCAST_BYTES:
                target_df = null_safe_merge_join(
                    target_df, keys_df.select(self.key), self.key, "left_anti"
                )
                return self._write(target_df, base.buckets)
            folders = []
            for bucket_group in (
                [affected] if sum(sizes) <= BROADCAST_BYTES else zip(affected)
            ):
                target_df, _ = read_old_and_new(bucket_group)
                group_keys_df = keys_df.where(
                    col("_bucket").isin(*bucket_group)
                ).select(self.key)
                target_df = null_safe_join(
                    target_df, broadcast(group_keys_df), self.key, "left_anti"
                )
                folders += self._write(target_df, base.buckets, regroup=False)
            return folders

    def _look_up(self, lookup_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Join ``lookup_df`` to its matching buckets, broadcasting it if it is small enough."""
        latest = self._latest()
        bucket = self._bucket(latest.buckets).cast("string")
        sizes = dict(
            lookup_df.groupBy(bucket).agg(estimate_broadcast_size(lookup_df)).collect()
        )
        df = self._scan(
            latest.schema, (n for n in latest.folders if _parse_bucket(n) in sizes)
        )
        can_broadcast = sum(sizes.values()) <= BROADCAST_BYTES
        return null_safe_join(
            df, broadcast(lookup_df) if can_broadcast else lookup_df, keys
        )

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(expr(self._bucket_by)), num_buckets)

    def _scan(self, schema: StructType, names: Iterable[str]) -> DataFrame:
        return self.spark.read.load(self._locations(names), "parquet", schema)

    def _write(
        self, df: DataFrame, num_buckets: int, regroup: bool = True
    ) -> list[str]:
        """Write ``df`` to a new folder and return its name, or its bucket subfolders if any."""
        name = self._data.new_subfolder()
        writer = df.write
        if self._bucket_by:
            bucketed_df = df.withColumn("bucket", self._bucket(num_buckets))
            output_df = (
                bucketed_df.hint("rebalance", "bucket") if regroup else bucketed_df
            )
            writer = output_df.write.partitionBy("bucket")
        writer.parquet(f"{self._data.location}/{name}", mode="append")
        return self._parts_of(name)

    def _parts_of(self, name: str) -> list[str]:
        return [
            f"{name}/{bucket}" for bucket in self._data.names(f"{name}/bucket=*")
        ] or [name]

    def _filled(self, names: list[str]) -> list[str]:
        return [name for name in names if _parse_bucket(name) or not self._bucket_by]

    def _commit(self, commit: Commit) -> None:
        self._commits.add(commit)
        self.after_commit()
        if expired := self._commits.numbered(commit.number - 2):
            for name in self._unused(
                expired.folders + expired.written, keep_previous=True
            ):
                self._data.remove_own(name)

    def _stored(self) -> list[str]:
        return [
            folder for name in self._data.names("*") for folder in self._parts_of(name)
        ]

    def _unused(self, names: list[str], keep_previous: bool) -> list[str]:
        """Return the unreferenced ``names``, collapsing a fully unused write to its root folder."""
        latest = self._latest()
        previous = (
            keep_previous and self._commits.numbered(latest.number - 1)
        ) or latest
        used = {
            name
            for commit in (latest, previous)
            for name in commit.folders + commit.written
        }
        write_ids = set(map(_parse_write_id, used))
        return sorted(
            {
                n if _parse_write_id(n) in write_ids else _parse_write_id(n)
                for n in set(names) - used
            }
        )

    def _locations(self, names: Iterable[str]) -> list[str]:
        return [f"{self._data.location}/{name}" for name in names]

    def _latest(self) -> Commit:
        commit = self._commits.latest()
        if commit is None:
            raise FileNotFoundError(f"no table has been written to {self.location}")
        return commit


class Result(NamedTuple):
    """The user-facing view of a table: rows matching ``condition``, without internal columns."""

    table: VersionedTable
    hidden: Sequence[str] = ()
    condition: str = "true"

    def read(self) -> DataFrame:
        """Read the current rows matching ``condition``, dropping the ``hidden`` columns."""
        return self.table.read().where(self.condition).drop(*self.hidden)


def _parse_write_id(name: str) -> str:
    return name.partition("/")[0]


def _parse_bucket(name: str) -> str:
    return name.partition("=")[2]
