"""Read and write folders of text files.

Each top-level file in a folder is a document, unless its name starts with ``.`` or ``_``.
Every reader also accepts a single file. Content is decoded as UTF-8: a leading byte-order mark is
dropped and malformed sequences are replaced with U+FFFD.

File extensions are ignored unless ``decompress`` is set, in which case files ending in
``.gz``, ``.gzip``, ``.deflate``, ``.bz2``, ``.zst`` or ``.zstd`` are decompressed.
"""

from __future__ import annotations

import posixpath
import uuid
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import decode_utf8
from termloom.sources.filesystem import Location, PathLike, escape_glob
from termloom.sources.special_files import (
    COMPRESSED_GLOB,
    COMPRESSED_NAME_PATTERN,
    SpecialFiles,
    watch_copying_names,
)

READER_OPTIONS = {
    # Disable partition discovery, which treats a subfolder like "a=b" as a partition and drops its sibling files.
    "recursiveFileLookup": True,
    # The local file system's checksum layer cannot open file names that contain a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}
# By default, file streams skip files more than a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"
SMALL_FOLDER_BYTES = 128 << 20
# Counting a document's terms within a single row takes about ten times its size in memory.
MAX_WHOLE_FILE_BYTES = 4 << 20
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class FolderDocuments(NamedTuple):
    """A folder's documents. Each non-empty one appears in either ``whole`` or ``lines`` as ``(doc_id, text)``."""

    doc_ids: DataFrame
    whole: DataFrame
    lines: DataFrame | None


def is_hidden(name: Column) -> Column:
    """Return whether a file name denotes a hidden or metadata file."""
    return name.startswith(".") | name.startswith("_")


def read_text(
    spark: SparkSession, path: PathLike, decompress: bool = False
) -> DataFrame:
    """Read ``(doc_id, text)`` with one row per line, so that files of any size are read in parallel."""
    source = _open(spark, path)
    lines = _coalesce_small_scan(
        _lines(_read_text_files(spark, source), source), source
    )
    special_files = SpecialFiles.at(spark, source, decompress)
    return lines.union(special_files.lines()) if special_files else lines


def read_text_stream(
    spark: SparkSession,
    folder: PathLike,
    decompress: bool = False,
    skip_copying: bool = False,
) -> DataFrame:
    """Stream the files that arrive in a folder, regardless of age, with the same schema as ``read_text``.

    ``hdfs dfs -put`` names a file ``*._COPYING_`` until the upload completes. Set ``skip_copying`` if
    the folder is populated that way, or if it is on a file system that PyArrow cannot list.
    """
    source = _open(spark, folder)
    options = {**READER_OPTIONS, "maxFileAge": UNLIMITED_FILE_AGE}
    text_stream = spark.readStream.load(
        escape_glob(source), "text", "value string", **options
    )
    compressed_stream = spark.readStream.load(
        escape_glob(source),
        "binaryFile",
        BINARY_FILE_SCHEMA,
        pathGlobFilter=COMPRESSED_GLOB,
        **options,
    )
    uri = F.col("_metadata.file_path")
    special_names = compressed_stream.filter(_is_document(uri, source)).select(
        _doc_id(uri)
    )
    if not skip_copying:
        special_names = special_names.union(watch_copying_names(spark, source))
    return _lines(text_stream, source).union(
        SpecialFiles(source, special_names, decompress).lines()
    )


def read_folder(
    spark: SparkSession, path: PathLike, decompress: bool = False
) -> FolderDocuments:
    """Read each document in the form that is cheapest to index.

    A small file is read as one row, so its terms can be counted without a shuffle. Large or possibly
    compressed files are read as lines. The choice uses only listing metadata, so no file is opened twice.
    """
    source = _open(spark, path)
    files = _read_binary_files(spark, source)
    is_large = F.col("_metadata.file_size") > MAX_WHOLE_FILE_BYTES
    doc_ids = _get_file_listing(files, source)
    lines = (
        None
        if files.filter(is_large).isEmpty()
        else _lines(_read_text_files(spark, source).filter(is_large), source)
    )
    if special_files := SpecialFiles.at(spark, source, decompress):
        doc_ids = doc_ids.union(special_files.listing().select("doc_id"))
        lines = (
            special_files.lines()
            if lines is None
            else lines.union(special_files.lines())
        )
    return FolderDocuments(
        doc_ids, _to_whole_documents(files.filter(~is_large), source), lines
    )


def read_corpus(
    spark: SparkSession, path: PathLike, decompress: bool = False
) -> DataFrame:
    """Read ``(doc_id, text)`` with one row per document, using the file name as ``doc_id``."""
    source = _open(spark, path)
    files = _read_binary_files(spark, source)
    non_empty_docs = _to_whole_documents(files, source)
    # The scan skips empty files, so recover them from the listing. Joining only IDs avoids shuffling text.
    empty_doc_ids = _get_file_listing(files, source).join(
        non_empty_docs.select("doc_id"), "doc_id", "left_anti"
    )
    docs = non_empty_docs.unionByName(empty_doc_ids.withColumn("text", F.lit("")))
    special_files = SpecialFiles.at(spark, source, decompress)
    return docs.union(special_files.whole()) if special_files else docs


def list_documents(spark: SparkSession, path: PathLike) -> DataFrame:
    """List ``(doc_id, n_bytes, modified_ms)`` without opening files. Size and time may be null for empty files."""
    source = _open(spark, path)
    files = _read_binary_files(spark, source)
    uri = F.col("_metadata.file_path")
    file_stats = files.filter(_is_natively_readable(uri, source)).select(
        _doc_id(uri), "length", F.unix_millis("modificationTime")
    )
    listing = (
        _get_file_listing(files, source)
        .join(file_stats, "doc_id", "left")
        .toDF("doc_id", "n_bytes", "modified_ms")
    )
    special_files = SpecialFiles.at(spark, source)
    return listing.union(special_files.listing()) if special_files else listing


def write_files(files: DataFrame, folder: PathLike) -> None:
    """Write ``(path, content)`` rows byte for byte as files under ``folder``, from the executors.

    Each file is written to a temporary path and then renamed, so watchers never see a partial file.
    Files are never overwritten: an identical file is skipped, which makes task retries idempotent,
    and one with different content raises an error.
    The folder must be on a file system that PyArrow can open, such as HDFS or a shared mount.
    """
    target = Location(files.sparkSession, folder)
    target.make_folder()
    target_uri = target.uri

    def write_partition(rows):
        filesystem, root = FileSystem.from_uri(target_uri)
        for path, content in rows:
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(f"not a plain relative path: {path!r}")
            final_path = f"{root}/{path}"
            temp_path = f"{root}/.{uuid.uuid4().hex}.part"
            if filesystem.get_file_info(final_path).is_file:
                with filesystem.open_input_file(final_path) as existing:
                    if existing.read() != content:
                        raise FileExistsError(
                            f"another file is in the way: {final_path}"
                        )
                continue
            if "/" in path:
                filesystem.create_dir(posixpath.dirname(final_path))
            with filesystem.open_output_stream(temp_path, compression=None) as output:
                output.write(content)
            filesystem.move(temp_path, final_path)

    files.select("path", "content").foreachPartition(write_partition)


def _open(spark: SparkSession, path: PathLike) -> Location:
    source = Location(spark, path).require_present()
    if source.name.startswith((".", "_")) and not source.is_folder():
        raise ValueError(f"Spark does not read hidden files: {source}")
    return source


def _coalesce_small_scan(scan: DataFrame, source: Location) -> DataFrame:
    """Coalesce a small folder's scan to one partition per core. Spark otherwise runs a task per 32 tiny files."""
    is_small = source.usage().n_bytes <= SMALL_FOLDER_BYTES
    return (
        scan.coalesce(scan.sparkSession.sparkContext.defaultParallelism)
        if is_small
        else scan
    )


def _read_binary_files(spark: SparkSession, source: Location) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .options(**READER_OPTIONS)
        .load(escape_glob(source))
    )


def _read_text_files(spark: SparkSession, source: Location) -> DataFrame:
    return spark.read.options(**READER_OPTIONS).text(escape_glob(source))


def _to_whole_documents(scan: DataFrame, source: Location) -> DataFrame:
    uri = F.col("_metadata.file_path")
    documents = scan.filter(_is_natively_readable(uri, source)).select(
        _doc_id(uri), decode_utf8("content").alias("text")
    )
    return _coalesce_small_scan(documents, source)


def _lines(scan: DataFrame, source: Location) -> DataFrame:
    uri = F.col("_metadata.file_path")
    return scan.filter(_is_natively_readable(uri, source)).select(
        _doc_id(uri), F.make_valid_utf8("value").alias("text")
    )


def _get_file_listing(scan: DataFrame, source: Location) -> DataFrame:
    """Return document IDs from a scan's input file list, parallelized in the JVM without a round trip to Python."""
    spark = scan.sparkSession
    jvm = spark._jvm
    files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    uris = spark._jsc.parallelize(
        jvm.scala.jdk.javaapi.CollectionConverters.asJava(files)
    )
    listing = spark._jsparkSession.createDataset(
        uris.rdd(), jvm.org.apache.spark.sql.Encoders.STRING()
    )
    uri = F.col("value")
    return (
        DataFrame(listing.toDF(), spark)
        .filter(_is_natively_readable(uri, source))
        .select(_doc_id(uri))
    )


def _is_document(uri: Column, source: Location) -> Column:
    """Match top-level, non-hidden files. The predicate uses only the path, so Spark prunes other files unopened."""
    depth = source.depth + 1 if source.is_folder() else source.depth
    is_top_level = uri.rlike(rf"^[^:/]+:(//[^/]*)?(/[^/]+){{{depth}}}$")
    return is_top_level & ~is_hidden(F.substring_index(uri, "/", -1))


def _is_natively_readable(uri: Column, source: Location) -> Column:
    """Return whether a file is a document handled by Spark's built-in readers."""
    return _is_document(uri, source) & ~uri.rlike(COMPRESSED_NAME_PATTERN)


def _doc_id(uri: Column) -> Column:
    # Escape "+", which is literal in a URI path but which url_decode would turn into a space.
    encoded_name = F.replace(F.substring_index(uri, "/", -1), F.lit("+"), F.lit("%2B"))
    return F.url_decode(encoded_name).alias("doc_id")
