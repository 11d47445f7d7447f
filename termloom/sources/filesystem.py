"""Path operations on any Hadoop-compatible file system available to the Spark session."""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject, is_instance_of
from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession

PathLike = str | os.PathLike

COPY_BUFFER_BYTES = 1 << 20
# Paths cannot contain NUL, so a full listing can be fetched from the JVM as one delimited string.
PATH_SEPARATOR = "\0"

# Uniquely named folders claimed by this process. ``remove_if_own`` never deletes any other folder.
_own_folders: set[str] = set()


class DiskUsage(NamedTuple):
    """File count and total size in bytes."""

    n_files: int
    n_bytes: int


class Location:
    """A file or folder path, resolved against the session's default file system."""

    def __init__(self, spark: SparkSession, path: PathLike):
        self._spark = spark
        unqualified_path = self._java_class("fs.Path")(os.fspath(path))
        self._fs = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> Location:
        return Location(self._spark, self._path.getParent().toString())

    @property
    def depth(self) -> int:
        """The number of path segments below the file system's root."""
        return self._path.depth()

    @property
    def uri(self) -> str:
        """The percent-encoded form of the path."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def usage(self) -> DiskUsage:
        """Return the recursive file count and total size of this path."""
        summary = self._fs.getContentSummary(self._path)
        return DiskUsage(summary.getFileCount(), summary.getLength())

    def child_names(self, pattern: str = "*") -> list[str]:
        """List the child names matching a glob, sorted. A file lists itself; a missing path returns an empty list."""
        if not self.exists():
            return []
        statuses = self._fs.listStatus(
            self._path, self._java_class("fs.GlobFilter")(pattern)
        )
        paths = self._java_class("fs.FileUtil").stat2Paths(statuses)
        listing = self._spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
            paths
        ).mkString(PATH_SEPARATOR)
        return sorted(
            path.rpartition("/")[2] for path in listing.split(PATH_SEPARATOR) if path
        )

    def require_present(self) -> Location:
        if not self.exists():
            raise FileNotFoundError(f"no such file or folder: {self}")
        return self

    def require_absent(self) -> Location:
        if self.exists():
            raise FileExistsError(f"the output path exists already: {self}")
        return self

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self}")

    def move_to(self, target: Location) -> None:
        if not self._fs.rename(self._path, target.require_absent()._path):
            raise OSError(f"cannot move {self} to {target}")

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to this file, which must not already exist."""
        with closing(self._fs.create(self._path, False)) as output:
            output.write(content)

    def fill_from(self, parts: Sequence[Location]) -> None:
        """Create this file by concatenating ``parts``.

        File systems with native concat, such as HDFS, relink the blocks without copying data, which
        removes the part files. Otherwise the bytes are streamed through a fixed-size buffer.
        """
        # Use the raw file system, since the local one would write a checksum file next to the output.
        fs = self._fs.getRawFileSystem() if self._is_checksummed() else self._fs
        if not (parts and self._relink(fs, parts)):
            self._copy(fs, parts)

    def claim(self, prefix: str) -> Location:
        """Reserve a unique child path that this process can write to and later delete with ``remove_if_own``."""
        folder = self._fresh_child(prefix)
        _own_folders.add(str(folder))
        return folder

    def remove_if_own(self) -> bool:
        """Delete this folder only if the current process claimed it. Return whether it was deleted."""
        if str(self) not in _own_folders or not self._fs.delete(self._path, True):
            return False
        _own_folders.remove(str(self))
        return True

    def new_folder_until_exit(self, prefix: str) -> Location:
        """Create a unique subfolder that is deleted when the Spark application exits."""
        folder = self._new_folder(prefix)
        self._fs.deleteOnExit(folder._path)
        return folder

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[Location]:
        """Create a unique subfolder that is deleted when the context exits."""
        folder = self._new_folder(prefix)
        try:
            yield folder
        finally:
            self._fs.delete(folder._path, True)

    def _fresh_child(self, prefix: str) -> Location:
        return (self / f"{prefix}-{uuid.uuid4().hex}").require_absent()

    def _new_folder(self, prefix: str) -> Location:
        folder = self._fresh_child(prefix)
        folder.make_folder()
        return folder

    def _is_checksummed(self) -> bool:
        return is_instance_of(
            self._spark.sparkContext._gateway,
            self._fs,
            self._java_class("fs.ChecksumFileSystem"),
        )

    def _relink(self, fs: JavaObject, parts: Sequence[Location]) -> bool:
        source_paths = self._spark.sparkContext._gateway.new_array(
            self._java_class("fs.Path"), len(parts)
        )
        for i, part in enumerate(parts):
            source_paths[i] = part._path
        fs.create(self._path, False).close()
        try:
            fs.concat(self._path, source_paths)
        except UnsupportedOperationException:
            return False
        return True

    def _copy(self, fs: JavaObject, parts: Sequence[Location]) -> None:
        with closing(fs.create(self._path)) as output:
            for part in parts:
                with closing(fs.open(part._path)) as source:
                    self._java_class("io.IOUtils").copyBytes(
                        source, output, COPY_BUFFER_BYTES
                    )

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.{name}")


def escape_glob(path: PathLike | Location) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", str(path))
