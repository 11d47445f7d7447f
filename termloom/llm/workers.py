"""Helpers for running Arrow functions on executors over size-bounded column slices."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

import termloom
from termloom.sources.filesystem import Location
from termloom.sources.scratch import new_scratch_path

# Intermediate arrays use about 20x the slice size. A single value above this limit gets its own slice.
SLICE_BYTES = 1 << 20
# Each batch is held in several copies, off-heap and in the Python worker. Spark's 64 MiB default suits numeric data.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def map_values(
    spark: SparkSession, func: ArrayFunction, values: Column, return_type: pa.DataType
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF. ``func`` must return one result per input value."""
    prepare_workers(spark)

    @F.arrow_udf(from_arrow_type(return_type))
    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch))
        # Python workers are reused, and the next task may need this memory for non-Arrow allocations.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return apply_to_slices.asNondeterministic()(values)


def map_texts(
    spark: SparkSession,
    func: ArrayFunction,
    return_type: pa.DataType,
    column: str = "text",
) -> Column:
    """Like ``map_values``, for a function that requires non-null, valid UTF-8 strings."""
    text_bytes = F.coalesce(column, F.lit("")).cast("binary")
    return map_values(
        spark, lambda values: func(decode_utf8_array(values)), text_bytes, return_type
    )


def with_struct_fields(
    rows: DataFrame, struct_col: Column, struct_type: pa.StructType
) -> DataFrame:
    """Add the fields of a struct as top-level columns."""
    temp_col, *_ = struct_type.names
    return rows.withColumn(temp_col, struct_col).withColumns(
        {name: F.col(temp_col)[name] for name in struct_type.names}
    )


def slices(values: pa.Array | pa.RecordBatch) -> Iterator[pa.Array | pa.RecordBatch]:
    """Recursively split a batch in half until each slice fits in ``SLICE_BYTES`` or has a single row."""
    if len(values) > 1 and values.nbytes > SLICE_BYTES:
        yield from slices(values[: len(values) // 2])
        yield from slices(values[len(values) // 2 :])
    elif len(values):
        yield values


def decode_utf8_array(values: pa.BinaryArray) -> pa.StringArray:
    """Decode a binary array as UTF-8, replacing invalid sequences with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()],
            pa.string(),
        )


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and lower the Arrow batch size unless it is already configured."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    _ship_library(spark)


@lru_cache(maxsize=1)
def _ship_library(spark: SparkSession) -> None:
    """Zip this package and add it to the executors' Python path, so it need not be installed there.

    Skipped when the package is running from an archive, which the executors already have.
    """
    package_dir = Path(termloom.__file__).parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    target = Location(
        spark, f"{new_scratch_path(spark, package_dir.name, outlive_scope=True)}.zip"
    )
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
