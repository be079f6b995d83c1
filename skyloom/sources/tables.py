"""Parquet tables with atomic writes that are safe to retry.

A table is a plain partitioned Parquet directory::

    <location>/<name>/v000001/_table.json                         schema and key
    <location>/<name>/v000001/table_commit=00000001-append-<label>/*.parquet
    <location>/<name>/signals/00000001/update.json                update signals

Each non-empty write adds one ``table_commit`` partition, and a replacement or compaction creates a
new version. A table supports a single writer and any number of concurrent readers.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyloom.operators.columns import align_by_name
from skyloom.sources.datasets import create_file_stream_reader
from skyloom.sources.folders import VERSION_PATTERN, Folder
from skyloom.sources.records import create_empty_df

COMMIT = "table_commit"
DEFINITION_FILE = "_table.json"
SIGNAL_SCHEMA = "signal_no int, table_path string, version string, last_commit int, signalled_at timestamp"
_COMMIT_DIGITS = 8
_COMMIT_PATTERN = f"{COMMIT}={'?' * _COMMIT_DIGITS}"


class _EmptyCommitError(Exception):
    """Raised to abort a commit that contains no rows."""


class _TableVersion(NamedTuple):
    """The directory and metadata of a single table version."""

    folder: Folder
    schema: StructType
    key: list[str]
    partition_by: list[str]

    @classmethod
    def open(cls, folder: Folder) -> _TableVersion:
        metadata = folder.read_json(DEFINITION_FILE)
        return cls(
            folder,
            StructType.fromJson(metadata["schema"]),
            metadata["key"],
            metadata["partition_by"],
        )

    @classmethod
    def define(
        cls,
        folder: Folder,
        schema: StructType,
        key: Sequence[str],
        partition_by: Sequence[str],
    ) -> _TableVersion:
        missing_cols = [
            name for name in (*key, *partition_by) if name not in schema.names
        ]
        if missing_cols:
            raise ValueError(
                f"key and partition columns must be in the schema: {missing_cols}"
            )
        version = cls(folder, schema.toNullable(), list(key), list(partition_by))
        metadata = {
            "schema": version.schema.jsonValue(),
            "key": version.key,
            "partition_by": version.partition_by,
        }
        folder.write_json(DEFINITION_FILE, metadata)
        return version

    @property
    def file_schema(self) -> StructType:
        return StructType([*self.schema, StructField(COMMIT, StringType())])

    def commits(self, operation: str = "*") -> int:
        return self.folder.count(f"{_COMMIT_PATTERN}-{operation}-*")

    def commit(self, df: DataFrame, operation: str, label: str = "") -> None:
        aligned_df = align_by_name(df, self.schema)
        commit_name = (
            f"{COMMIT}={self.commits() + 1:0{_COMMIT_DIGITS}d}-{operation}-{label}"
        )
        with suppress(_EmptyCommitError), self.folder.publishing(
            commit_name
        ) as staging_dir:
            aligned_df.write.partitionBy(*self.partition_by).parquet(staging_dir.path)
            if operation in ("append", "upsert") and not staging_dir.has_parquet_rows():
                raise _EmptyCommitError


class Table:
    """A named table under a location on shared storage."""

    def __init__(self, spark: SparkSession, location: str, name: str) -> None:
        if not re.fullmatch(r"[A-Za-z]\w*", name):
            raise ValueError(
                f"a table name is a letter followed by letters, digits or underscores, got {name!r}"
            )
        self.spark = spark
        self.location = str(location)
        self.name = name
        self.folder = Folder(spark, location) / name
        self._known: _TableVersion | None = None

    def _current(self) -> _TableVersion:
        folder = self.folder.current_version()
        if self._known is None or self._known.folder.path != folder.path:
            self._known = _TableVersion.open(folder)
        return self._known

    def companion(self, suffix: str) -> Table:
        """Return the table ``<name>_<suffix>`` in the same location."""
        return Table(self.spark, self.location, f"{self.name}_{suffix}")

    def exists(self) -> bool:
        return self.folder.has_version()

    @property
    def schema(self) -> StructType:
        return self._current().schema

    @property
    def key(self) -> list[str]:
        return self._current().key

    @property
    def last_commit(self) -> int:
        """The number of commits since the table was created or last rewritten."""
        return self._current().commits()

    def has_commit(self, label: str) -> bool:
        """Return whether a write with this label has been committed in any table version."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label may hold letters, digits, dots, dashes and underscores, got {label!r}"
            )
        return (
            self.folder.count(
                f"{VERSION_PATTERN}/{_COMMIT_PATTERN}-{{append,upsert}}-{label}"
            )
            > 0
        )

    def create_if_absent(
        self,
        schema: StructType | str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ) -> Table:
        """Create an empty table if it does not exist. An existing table is left unchanged."""
        if not self.exists():
            table_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            with self.folder.new_version() as folder:
                _TableVersion.define(folder, table_schema, key, partition_by)
        return self

    def replace(
        self, df: DataFrame, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> Table:
        """Overwrite the table's data and schema with ``df``, which may itself read from this table."""
        return self._rewrite(df, key, partition_by, "replace")

    def _rewrite(
        self,
        df: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str],
        operation: str,
    ) -> Table:
        with self.folder.new_version() as folder:
            _TableVersion.define(folder, df.schema, key, partition_by).commit(
                df, operation
            )
        return self

    def append(self, df: DataFrame, label: str = "") -> Table:
        """Append rows, matching columns by name. Passing a ``label`` makes the write idempotent."""
        if not (label and self.has_commit(label)):
            self._current().commit(df, "append", label)
        return self

    def upsert(self, df: DataFrame, label: str = "") -> Table:
        """Upsert rows, superseding all existing rows with the same key. Only ``df`` is written (merge-on-read)."""
        version = self._current()
        if not version.key:
            raise ValueError(f"table {self.name} has no key to upsert by")
        if not (label and self.has_commit(label)):
            version.commit(df, "upsert", label)
        return self

    def compact(self, min_commits: int = 1, min_growth: float = 0.0) -> Table:
        """Compact ``min_commits`` or more commits into one, dropping superseded rows and merging small files.

        With ``min_growth``, skip compaction until the table has grown by that fraction of its first commit's
        size, which keeps the total compaction cost proportional to the table size. Consumers are unaffected.
        """
        version = self._current()
        if version.commits() < max(1, min_commits):
            return self
        (first_commit,) = version.folder.glob(f"{COMMIT}={1:0{_COMMIT_DIGITS}d}-*")
        if (
            min_growth
            and version.folder.size() < (1 + min_growth) * first_commit.size()
        ):
            return self
        rebalanced_df = self.read().hint("rebalance", *version.partition_by)
        return self._rewrite(
            rebalanced_df, version.key, version.partition_by, "compact"
        )

    def read(self, with_commit: bool = False) -> DataFrame:
        """Read the current snapshot, optionally including each row's commit number."""
        version = self._current()
        df = self.spark.read.schema(version.file_schema).parquet(version.folder.path)
        if version.commits("upsert") and version.commits() > 1:
            df = _drop_superseded_rows(df, version.key)
        extra_cols = (
            [F.expr(f"int(left({COMMIT}, {_COMMIT_DIGITS})) AS {COMMIT}")]
            if with_commit
            else []
        )
        return df.select(*version.schema.names, *extra_cols)

    def replaced_since(self, version: str) -> bool:
        """Return whether the table was replaced after the given version. Compactions do not count."""
        replace_commits = self.folder.glob(
            f"{VERSION_PATTERN}/{_COMMIT_PATTERN}-replace-*"
        )
        return any(commit.path.split("/")[-2] > version for commit in replace_commits)

    def read_stream(self, starting_version: str) -> DataFrame:
        """Stream the rows of ``starting_version`` and all later appends and upserts, across compactions.

        A version must therefore be retained until every consumer has caught up with the next one.
        """
        version = self._current()
        if version.partition_by:
            raise ValueError(f"table {self.name} is partitioned and cannot be followed")
        commit_glob = f"{self.folder.path}/{VERSION_PATTERN}/{COMMIT}=*"
        stream_df = (
            create_file_stream_reader(self.spark, version.schema)
            .option("recursiveFileLookup", True)
            .parquet(commit_glob)
        )
        row_version, row_commit = (
            F.split_part("_metadata.file_path", F.lit("/"), F.lit(index))
            for index in (-3, -2)
        )
        is_change = row_commit.rlike(r"=\d+-(append|upsert)-")
        return stream_df.filter(
            (row_version == starting_version)
            | (row_version > starting_version) & is_change
        )

    def signal_update(self, only_if_changed: bool = False) -> None:
        """Notify downstream jobs of a completed load, optionally only if the table changed since the last signal."""
        signals_dir = self.folder / "signals"
        version = self._current()
        state = {"version": version.folder.name, "last_commit": version.commits()}
        latest_signal = signals_dir.last("[0-9]*")
        if (
            only_if_changed
            and latest_signal
            and state.items() <= latest_signal.read_json("update.json").items()
        ):
            return
        signal_no = int(latest_signal.name) + 1 if latest_signal else 1
        payload = {
            "signal_no": signal_no,
            "table_path": self.folder.path,
            **state,
            "signalled_at": datetime.now(timezone.utc).isoformat(),
        }
        with signals_dir.publishing(f"{signal_no:08d}") as staging_dir:
            staging_dir.write_json("update.json", payload)

    def signals(self) -> DataFrame:
        """Return the update signal history, one row per signal."""
        signals_dir = self.folder / "signals"
        if not signals_dir.exists():
            return create_empty_df(self.spark, SIGNAL_SCHEMA)
        return self.spark.read.schema(SIGNAL_SCHEMA).json(
            signals_dir.path, recursiveFileLookup=True
        )


def _drop_superseded_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    upserts_df = df.filter(F.col(COMMIT).rlike(r"^\d+-upsert-"))
    latest_commits_df = upserts_df.groupBy(*key).agg(F.max(COMMIT).alias("_latest"))
    return df.join(latest_commits_df, list(key), "left").filter(
        f"_latest IS NULL OR {COMMIT} >= _latest"
    )


def scan_table(table: Table, columns: Sequence[str] | None = None) -> DataFrame:
    """Read all rows of a table, optionally selecting a subset of columns."""
    return table.read().select(*(columns or ["*"]))
