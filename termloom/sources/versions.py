"""Versioned Parquet tables that never overwrite existing data.

Every write goes to a new numbered folder and is committed only once Spark has written its
``_SUCCESS`` marker. A job that fails midway therefore leaves the previous version readable and can
safely be retried. A table supports one writer at a time.

Expired versions can no longer be read. Folders used only by expired versions are deleted if the
current process wrote them. Folders from earlier runs are never deleted: their paths are returned
for the table's owner to clean up.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Collection, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termloom.sources.filesystem import Location, PathLike, escape_glob

VERSION_FOLDER_PATTERN = re.compile(r"v(\d+)(?:-from(\d+))?-[0-9a-f]+")
COMPACTION_INTERVAL = 16
# Some clusters disable the _SUCCESS marker, so writers that rely on it enable it explicitly.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}


def has_success_marker(folder: Location) -> bool:
    """Return whether the folder contains Spark's ``_SUCCESS`` marker."""
    return (folder / "_SUCCESS").exists()


class Version(NamedTuple):
    """A single write covering versions ``first`` through ``number``, which are usually the same."""

    number: int
    first: int
    folder: str


class VersionExpiredError(LookupError):
    """Raised when the requested table version is no longer retained."""


class VersionedTable:
    """A table stored as numbered versions under one root folder.

    The ``lookup_key`` column is written with a Bloom filter, so point lookups on it skip nearly all
    row groups.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        schema: str | None = None,
        lookup_key: str | None = None,
    ):
        self._spark = spark
        self._root = Location(spark, root)
        self._schema: StructType | str | None = schema
        self._write_options = dict(SUCCESS_MARKER_OPTIONS)
        if lookup_key:
            self._write_options[f"parquet.bloom.filter.enabled#{lookup_key}"] = True
            self._write_options["parquet.bloom.filter.adaptive.enabled"] = True

    def finished(self, after: int = -1, up_to: float = math.inf) -> Iterator[Version]:
        """Yield the fewest committed versions that cover the range ``(after, up_to]``, latest first."""
        for version in sorted(
            self._begun(),
            key=lambda version: (-version.number, version.first, version.folder),
        ):
            if (
                after < version.first
                and version.number <= up_to
                and has_success_marker(Location(self._spark, version.folder))
            ):
                up_to = version.first - 1
                yield version

    def newest(self, up_to: float = math.inf) -> Version | None:
        """Return the latest committed version, or ``None`` if there is none."""
        return next(self.finished(up_to=up_to), None)

    def next_number(self) -> int:
        """Return the latest committed version number plus one, or 1 for a new table."""
        latest = self.newest()
        return latest.number + 1 if latest else 1

    def read(self, *versions: Version) -> DataFrame:
        """Read the union of the given versions, defaulting to the latest version."""
        versions = versions or (self.newest(),)
        if versions[0] is None:
            raise FileNotFoundError(f"no finished version in {self._root}")
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        df = reader.parquet(*(escape_glob(version.folder) for version in versions))
        self._schema = df.schema
        return df

    def write(
        self, df: DataFrame, number: int | None = None, first: int | None = None
    ) -> DataFrame:
        """Write a version, by default the next one, and return it read back from storage."""
        number = self.next_number() if number is None else number
        folder = self._root.claim(
            f"v{number:08d}" if first is None else f"v{number:08d}-from{first}"
        )
        version = Version(number, first or number, str(folder))
        df.write.options(**self._write_options).parquet(version.folder)
        self._schema = df.schema
        return self.read(version)

    def discard_besides(self, retained: Collection[Version]) -> list[str]:
        """Delete this process's unretained folders, committed or not. Return those written by other processes."""
        obsolete_folders = (
            version.folder for version in self._begun() if version not in retained
        )
        return [
            folder
            for folder in obsolete_folders
            if not Location(self._spark, folder).remove_if_own()
        ]

    def _begun(self) -> list[Version]:
        root = str(self._root)
        matches = filter(
            None, map(VERSION_FOLDER_PATTERN.fullmatch, self._root.child_names())
        )
        return [
            Version(int(match[1]), int(match[2] or match[1]), f"{root}/{match[0]}")
            for match in matches
        ]


# Computes a table's rows from its latest snapshot and subsequent updates. Without a snapshot, it
# combines the updates into a single equivalent update.
MergeFunction = Callable[[DataFrame | None, DataFrame], DataFrame]


def append_rows(snapshot: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Append updates to the snapshot. This is the merge function for append-only tables."""
    return updates if snapshot is None else snapshot.unionByName(updates)


class IncrementalTable:
    """A merge-on-read table of a snapshot plus numbered updates, so write cost scales with update size.

    Updates are numbered from 1. Writing the same number twice, as a stream does when it replays a
    batch, is idempotent. A table with a declared ``schema`` reads as empty until the first write.

    Compaction is tiered: every ``compact_every`` updates are merged into one, as are every
    ``compact_every`` merged updates, and so on, so a reader opens a logarithmic number of folders.
    The snapshot is rewritten only once the updates are at least as large as it is.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: PathLike,
        merge: MergeFunction = append_rows,
        compact_every: int = COMPACTION_INTERVAL,
        schema: str | None = None,
        lookup_key: str | None = None,
    ):
        if compact_every < 2:
            raise ValueError("a compaction needs at least two updates")
        self._spark = spark
        self._root = root
        self._snapshots = VersionedTable(spark, f"{root}/snapshots", schema, lookup_key)
        self._updates = VersionedTable(spark, f"{root}/updates", schema, lookup_key)
        self._merge = merge
        self._compact_every = compact_every
        self._expiries = Location(spark, f"{root}/kept-from")
        self._schema = schema

    def exists(self) -> bool:
        """Return whether any snapshot or update has been committed."""
        return bool(self._snapshots.newest() or self._updates.newest())

    def newest_number(self) -> int:
        """Return the latest version number, or 0 before the first update."""
        return max(self._updates.next_number(), self._snapshots.next_number()) - 1

    def kept_numbers(self) -> range:
        """Return the range of version numbers that can still be read."""
        return range(self._oldest_number(), self.newest_number() + 1)

    def create(self, df: DataFrame) -> DataFrame:
        """Write the initial snapshot (version 0) and return it read back from storage."""
        if self.exists():
            raise FileExistsError(f"there is a table at {self._root} already")
        return self._snapshots.write(df, 0)

    def update(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Write an update, by default the next one, and return it read back from storage."""
        number = self.newest_number() + 1 if number is None else number
        written_df = self._updates.write(df, number)
        if number % self._compact_every == 0:
            self._compact(number)
        return written_df

    def read(
        self,
        up_to: float = math.inf,
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table as of version ``up_to``. ``keep`` filters rows by key before the merge."""
        if up_to < self._oldest_number():
            raise VersionExpiredError(f"version {up_to} of {self._root} has expired")
        snapshot, updates = self._pieces(up_to)
        snapshot_df = keep(self._snapshots.read(snapshot)) if snapshot else None
        if updates:
            return self._merge(snapshot_df, keep(self._updates.read(*updates)))
        if snapshot_df is not None:
            return snapshot_df
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been stored at {self._root}")
        return self._spark.createDataFrame([], self._schema)

    def expire(self, n_retained: int, rewrite: bool = False) -> list[str]:
        """Expire all but the last ``n_retained`` versions and return obsolete folders from earlier runs.

        With ``rewrite``, the oldest retained version is first written as a snapshot. This costs a full
        rewrite, but also reclaims superseded rows stored alongside current ones. Expiration can safely
        be interrupted at any point and retried.
        """
        if n_retained < 1:
            raise ValueError("the newest state cannot expire")
        retained = self.kept_numbers()[-n_retained:]
        if rewrite and self._pieces(retained[0])[1]:
            self._snapshots.write(self.read(retained[0]), retained[0])
        (self._expiries / str(retained[0])).make_folder()
        referenced = {
            version
            for snapshot, updates in map(self._pieces, retained)
            for version in (snapshot, *updates)
        }
        return self._snapshots.discard_besides(
            referenced
        ) + self._updates.discard_besides(referenced)

    def _oldest_number(self) -> int:
        return max(map(int, self._expiries.child_names()), default=0)

    def _pieces(self, up_to: float) -> tuple[Version | None, list[Version]]:
        """Return the snapshot and updates needed to reconstruct version ``up_to``."""
        snapshot = self._snapshots.newest(up_to)
        return snapshot, list(
            self._updates.finished(
                after=snapshot.number if snapshot else 0, up_to=up_to
            )
        )

    def _compact(self, number: int) -> None:
        snapshot, updates = self._pieces(number)
        if snapshot is None or self._size(*updates) >= self._size(snapshot):
            self._snapshots.write(self.read(number), number)
            return
        span = self._compact_every
        while number % (span * self._compact_every) == 0:
            span *= self._compact_every
        if (
            len(
                recent := [
                    version for version in updates if version.number > number - span
                ]
            )
            > 1
        ):
            self._updates.write(
                self._merge(None, self._updates.read(*recent)), number, recent[-1].first
            )

    def _size(self, *versions: Version) -> int:
        return sum(
            Location(self._spark, version.folder).usage().n_bytes
            for version in versions
        )
