"""Parquet tables with atomic multi-table commits.

Each write goes to new directories and becomes visible when an empty marker file is created::

    <path>/<table>/commit=00000002-5f1c09ab/...
    <path>/_commits/00000002-5f1c09ab.add.<label>

A job that stops before writing the marker leaves orphaned directories that readers ignore, and a
committed label is never applied again. Commits never rename, overwrite or delete files, so they are
also atomic on object stores and do not affect running queries. A store supports one writer at a time.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from playtally.operators.joins import null_safe_semi_join
from playtally.operators.versions import get_latest_per_key
from playtally.schemas import Schema, to_ddl
from playtally.sources import files

logger = logging.getLogger(__name__)

COMMIT = "commit"
COMMIT_MARKER_DIR = "_commits"


@dataclass(frozen=True)
class Table:
    """Definition of a stored table.

    Attributes:
        key: Upsert key. If set, a commit's rows replace all earlier rows with the same key;
            otherwise they are appended.
        partition_by: Partition columns, which enable partition pruning on read.
        rebalance: Whether to shuffle by the partition columns before writing, so small partitions
            get few files and large ones get many tasks. Not worth it for only a few partitions.
        snapshot: Whether every commit holds the full table, so that only the latest is read.
    """

    name: str
    schema: Schema
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    rebalance: bool = True
    snapshot: bool = False


class CommitMarker(NamedTuple):
    """A completed commit. Its mode is ``add``, or ``replace`` if it supersedes all earlier commits."""

    commit_id: str
    mode: str
    label: str


@dataclass(frozen=True)
class Commit:
    """Handle for reading and writing the data of a single commit."""

    store: "Store"
    commit_id: str

    def folder(self, table_name: str) -> str:
        """Return the table's data directory for this commit."""
        return f"{self.store.path}/{table_name}/{COMMIT}={self.commit_id}"

    def write(self, table: Table, df: DataFrame) -> None:
        """Write rows to a table in this commit, using the schema's column order and types."""
        typed_df = df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in table.schema.items()
            )
        )
        if table.partition_by and table.rebalance:
            typed_df = typed_df.hint("rebalance", *table.partition_by)
        typed_df.write.partitionBy(*table.partition_by).parquet(self.folder(table.name))
        self.store.written.append((self, self.folder(table.name)))

    def read(self, table: Table) -> DataFrame:
        """Read the rows that this commit wrote to a table."""
        return self.store.spark.read.schema(to_ddl(table.schema)).parquet(
            self.folder(table.name)
        )


class Store:
    """A directory of tables that are committed together."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self.written: list[tuple[Commit, str]] = []
        self._known: list[CommitMarker] = []

    def history(self) -> list[CommitMarker]:
        """Return all completed commits, oldest first. Later calls fetch only new markers."""
        marker_dir = f"{self.path}/{COMMIT_MARKER_DIR}"
        while marker_names := files.list_names(
            self.spark, marker_dir, self._upcoming if self._known else ""
        ):
            self._known += [
                CommitMarker(*map(unquote, name.split(".", 2))) for name in marker_names
            ]
        return list(self._known)

    @property
    def _upcoming(self) -> str:
        """The next commit number, zero-padded so that names sort in commit order."""
        last_number = (
            int(self._known[-1].commit_id.partition("-")[0]) if self._known else 0
        )
        return f"{last_number + 1:08d}"

    def has(self, label: str) -> bool:
        """Return whether a commit with this label has completed."""
        return any(marker.label == label for marker in self.history())

    def live_commits(self) -> list[Commit]:
        """Return the commits that make up the store's current state, oldest first."""
        commits: list[Commit] = []
        for marker in self.history():
            if marker.mode == "replace":
                commits.clear()
            commits.append(Commit(self, marker.commit_id))
        return commits

    def latest(self) -> Commit:
        """Return the latest commit. Raise ``FileNotFoundError`` if there are no commits."""
        commits = self.live_commits()
        if not commits:
            raise FileNotFoundError(f"nothing is stored in {self.path}")
        return commits[-1]

    @contextmanager
    def commit(self, label: str, replace: bool = False) -> Iterator[Commit]:
        """Atomically commit the writes made inside the ``with`` block, unless it raises."""
        initial_history = self.history()
        commit = Commit(self, f"{self._upcoming}-{uuid4().hex[:8]}")
        yield commit
        if self.history() != initial_history:
            raise RuntimeError(f"another writer committed to {self.path}; run again")
        marker_name = f"{commit.commit_id}.{'replace' if replace else 'add'}.{quote(label, safe='')}"
        files.write_text(
            self.spark, f"{self.path}/{COMMIT_MARKER_DIR}/{marker_name}", ""
        )
        logger.info("committed %s to %s as %s", label, self.path, commit.commit_id)

    def read(
        self,
        table: Table,
        predicate: Column | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame.

        ``predicate`` prunes files before the latest version of each key is selected. On a keyed table
        it must therefore match a key's newer rows whenever it matches its older ones. ``among`` is
        applied at the same stage as a semi join, so a load shuffles only its keys, not the whole table.
        """
        commits = self.live_commits()[-1:] if table.snapshot else self.live_commits()
        if not commits:
            return self.spark.createDataFrame([], to_ddl(table.schema)).limit(0)
        df = (
            self.spark.read.schema(to_ddl(table.schema | {COMMIT: "string"}))
            .option("basePath", f"{self.path}/{table.name}")
            .parquet(*(commit.folder(table.name) for commit in commits))
        )
        if predicate is not None:
            df = df.filter(predicate)
        if among is not None:
            df = null_safe_semi_join(df, among)
        if table.key and len(commits) > 1:
            df = get_latest_per_key(df, table.key, COMMIT, oldest=commits[0].commit_id)
        return df.select(*table.schema)

    def discard_own_versions(self) -> None:
        """Delete directories written by this instance that do not belong to a live commit."""
        live_commits = self.live_commits()
        for commit, commit_dir in self.written:
            if commit not in live_commits:
                fs, hadoop_path = files.get_filesystem_and_path(self.spark, commit_dir)
                fs.delete(hadoop_path, True)

    def obsolete_folders(self) -> list[str]:
        """List directories of superseded or aborted commits, for the storage retention policy."""
        live_dirs = {f"{COMMIT}={commit.commit_id}" for commit in self.live_commits()}
        return [
            f"{self.path}/{table_name}/{commit_dir}"
            for table_name in files.list_names(self.spark, self.path)
            for commit_dir in files.list_names(
                self.spark, f"{self.path}/{table_name}", f"{COMMIT}="
            )
            if commit_dir not in live_dirs and commit_dir < f"{COMMIT}={self._upcoming}"
        ]
