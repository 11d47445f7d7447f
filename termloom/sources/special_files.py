"""Read files that Spark's built-in readers treat specially because of their names.

Spark decompresses any file with an extension such as ``.gz``, regardless of content, and skips
``*._COPYING_`` files. To treat these as regular documents, the executors read them through PyArrow.
"""

from __future__ import annotations

import io
import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from termloom.sources.filesystem import Location

# Extensions that Spark maps to a compression codec, and the Hadoop shell's suffix for in-progress uploads.
COMPRESSED_EXTENSIONS = (
    "br",
    "bz2",
    "deflate",
    "gz",
    "gzip",
    "lz4",
    "lzo",
    "lzo_deflate",
    "snappy",
    "xz",
    "zst",
    "zstd",
)
COPYING_SUFFIX = "._COPYING_"
# PyArrow codec name for each extension that ``decompress`` supports.
CODECS = {
    "bz2": "bz2",
    "deflate": "gzip",
    "gz": "gzip",
    "gzip": "gzip",
    "zst": "zstd",
    "zstd": "zstd",
}

COMPRESSED_NAME_PATTERN = rf"(?i)\.({'|'.join(COMPRESSED_EXTENSIONS)})\z"
_CASE_INSENSITIVE_EXTENSIONS = re.sub(
    "[a-z]",
    lambda letter: f"[{letter[0]}{letter[0].upper()}]",
    ",".join(COMPRESSED_EXTENSIONS),
)
COMPRESSED_GLOB = f"*.{{{_CASE_INSENSITIVE_EXTENSIONS}}}"
SPECIAL_GLOB = f"{{{COMPRESSED_GLOB},*{COPYING_SUFFIX}}}"

RANGE_BYTES = 16 << 20
LOOKAHEAD_BYTES = 64 << 10
LINES_PER_BATCH = 10_000
LINE_END = re.compile(rb"\r\n|\r|\n")
LISTING_SCHEMA = "doc_id string, n_bytes bigint, modified_ms bigint"
TEXT_SCHEMA = "doc_id string, text string"


class SpecialFiles:
    """Reader for the files named by a batch or streaming ``(doc_id)`` DataFrame. Subfolders are skipped."""

    def __init__(self, folder: Location, names: DataFrame, decompress: bool = False):
        self._uri = folder.uri
        self._names = names
        self._codecs = CODECS if decompress else {}

    @classmethod
    def at(
        cls, spark: SparkSession, source: Location, decompress: bool = False
    ) -> SpecialFiles | None:
        """Find the non-hidden special files at a folder or file path. Return None if there are none."""
        names = [
            name
            for name in source.child_names(SPECIAL_GLOB)
            if not name.startswith((".", "_"))
        ]
        if not names:
            return None
        folder = source if source.is_folder() else source.parent
        return cls(
            folder, spark.createDataFrame(pa.table({"doc_id": names})), decompress
        )

    def listing(self) -> DataFrame:
        """Return ``(doc_id, n_bytes, modified_ms)`` for each file."""
        return self._names.mapInArrow(partial(_stat_files, self._uri), LISTING_SCHEMA)

    def whole(self) -> DataFrame:
        """Read ``(doc_id, text)`` with one row per file."""
        return self.listing().mapInArrow(
            partial(_read_texts, self._uri, self._codecs), TEXT_SCHEMA
        )

    def lines(self) -> DataFrame:
        """Read ``(doc_id, text)`` with one row per line. Byte ranges are read in parallel unless decompressing."""
        start_offsets = F.explode(F.sequence(F.lit(0), "n_bytes", F.lit(RANGE_BYTES)))
        ranges = self.listing().select("doc_id", start_offsets.alias("start"))
        partitioned_ranges = ranges.repartition(
            ranges.sparkSession.sparkContext.defaultParallelism, "doc_id", "start"
        )
        return partitioned_ranges.mapInArrow(
            partial(_lines, self._uri, self._codecs), TEXT_SCHEMA
        )


def watch_copying_names(spark: SparkSession, folder: Location) -> DataFrame:
    """Stream ``*._COPYING_`` file names as ``(doc_id)`` rows as they appear in a folder."""
    spark.dataSource.register(CopyingNamesDataSource)
    return (
        spark.readStream.format(CopyingNamesDataSource.name())
        .option("folder", folder.uri)
        .load()
    )


class CopyingNamesDataSource(DataSource):
    """Streaming data source used by ``watch_copying_names``."""

    def schema(self) -> str:
        return "doc_id string"

    def streamReader(self, schema: object) -> DataSourceStreamReader:
        return _CopyingNamesReader(self.options["folder"])


class _CopyingNamesReader(DataSourceStreamReader):
    """Stream reader whose offset lists the folder's ``*._COPYING_`` names. It stays small because uploads finish."""

    def __init__(self, uri: str):
        self._uri = uri

    def initialOffset(self) -> dict:
        return {"names": []}

    def latestOffset(self) -> dict:
        filesystem, root = FileSystem.from_uri(self._uri)
        names = (
            entry.base_name for entry in filesystem.get_file_info(FileSelector(root))
        )
        return {
            "names": sorted(
                name
                for name in names
                if name.endswith(COPYING_SUFFIX) and name[0] not in "._"
            )
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(sorted(set(end["names"]) - set(start["names"])))]

    def read(self, partition: InputPartition) -> Iterator[tuple[str]]:
        return ((name,) for name in partition.value)


def _stat_files(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    for batch in batches:
        entries = filesystem.get_file_info(
            [f"{root}/{name}" for name in batch["doc_id"].to_pylist()]
        )
        if file_stats := [
            (entry.base_name, entry.size, entry.mtime_ns // 1_000_000)
            for entry in entries
            if entry.is_file
        ]:
            yield pa.record_batch(
                list(zip(*file_stats)), ["doc_id", "n_bytes", "modified_ms"]
            )


def _read_texts(
    uri: str, codecs: dict[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    for name in (name for batch in batches for name in batch["doc_id"].to_pylist()):
        with filesystem.open_input_stream(
            f"{root}/{name}", _get_codec(name, codecs)
        ) as stream:
            yield pa.record_batch(
                {
                    "doc_id": [name],
                    "text": [stream.read().decode("utf-8-sig", "replace")],
                }
            )


def _lines(
    uri: str, codecs: dict[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    for name, start in (row.values() for batch in batches for row in batch.to_pylist()):
        with filesystem.open_input_file(f"{root}/{name}") as file:
            for lines in batched(
                _read_lines_in_range(file, start, _get_codec(name, codecs)),
                LINES_PER_BATCH,
            ):
                yield pa.record_batch({"doc_id": [name] * len(lines), "text": lines})


def _read_lines_in_range(
    file: pa.NativeFile, start: int, codec: str | None
) -> Iterator[str]:
    """Yield the lines that start in a byte range. Compressed files are not splittable, so the first range reads all."""
    if codec:
        stream = io.BytesIO() if start else pa.CompressedInputStream(file, codec)
    else:
        aligned_start = _find_next_line_start(file, start)
        aligned_end = _find_next_line_start(file, start + RANGE_BYTES)
        stream = io.BytesIO(file.read_at(aligned_end - aligned_start, aligned_start))
    for line_index, line in enumerate(io.TextIOWrapper(stream, "utf-8", "replace")):
        if line := (
            line.removeprefix("\N{BYTE ORDER MARK}")
            if start == line_index == 0
            else line
        ):
            yield line.removesuffix("\n")


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line start at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, file.size(), LOOKAHEAD_BYTES):
        # Read one extra byte to detect a CRLF that spans the buffer boundary.
        match = LINE_END.search(file.read_at(LOOKAHEAD_BYTES + 1, position))
        if match and match.start() < LOOKAHEAD_BYTES:
            return position + match.end()
    return file.size()


def _get_codec(name: str, codecs: dict[str, str]) -> str | None:
    return codecs.get(name.rpartition(".")[2].lower())


# Pickle this module by value so that executors need only PyArrow installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
