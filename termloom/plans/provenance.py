"""Input fingerprinting to verify that a checkpointed stage was built from the same source."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from termloom.sources.filesystem import Location, PathLike, escape_glob
from termloom.sources.folders import READER_OPTIONS, list_documents
from termloom.sources.pinning import SettingsMismatchError, record_or_validate_settings

# A stage's input: the path of a text file or directory, or the DataFrames it reads.
Source = PathLike | Sequence[DataFrame]


def record_or_validate_source(
    spark: SparkSession, metadata_dir: Location, source: Source, input_id: str | None
) -> None:
    """Record a stage's input fingerprint in ``metadata_dir``, or raise if it differs from the recorded one.

    Files are identified by name, size and modification time. The file check is skipped if the path no
    longer exists, since a completed stage does not need it. A DataFrame is identified by its input files
    and ``input_id``, falling back to its logical plan. One with neither files nor an ID never matches.
    """
    try:
        if isinstance(source, PathLike):
            location = Location(spark, source)
            name, files = str(location), (
                list_documents(spark, source) if location.exists() else None
            )
        else:
            name, files = input_id or _canonical_plans(source), _list_input_files(
                spark, source
            )
        record_or_validate_settings(spark, str(metadata_dir / "name"), name=name)
        if files is not None:
            record_or_validate_settings(spark, str(metadata_dir / "files"), files=files)
    except SettingsMismatchError:
        hint = (
            ""
            if isinstance(source, PathLike) or input_id
            else "; a table without files needs an input_id"
        )
        raise SettingsMismatchError(
            f"the stage {metadata_dir.name!r} was made from other files or rows{hint}"
        ) from None


def _canonical_plans(dfs: Sequence[DataFrame]) -> list[str]:
    return [
        (
            df._jdf.queryExecution().analyzed().canonicalized().toString()
            if df.inputFiles()
            else uuid.uuid4().hex
        )
        for df in dfs
    ]


def _list_input_files(
    spark: SparkSession, dfs: Sequence[DataFrame]
) -> DataFrame | None:
    paths = sorted({escape_glob(unquote(uri)) for df in dfs for uri in df.inputFiles()})
    if not paths:
        return None
    return spark.read.load(paths, "binaryFile", **READER_OPTIONS).select(
        "path", "length", "modificationTime"
    )
