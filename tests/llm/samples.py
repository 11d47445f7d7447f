"""Synthetic text and table helpers for the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparing import collect_rows

SYLLABLES = "ba ko mi nu ré sa ti vo ße lu da fe".split()
# Column names that the operators use internally or in their output, plus two that require quoting.
CONFLICTING_COLUMNS = "row row_key n_rows serial hash content digest kept keep_id score label fingerprint rank part a.b".split()
CONFLICTING_COLUMNS += ["two words"]


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def frame(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def check_and_drop_conflicting_columns(
    df: DataFrame, *extra_columns: str
) -> list[tuple]:
    """Assert that the columns from ``with_conflicting_columns`` are unchanged and return the rows without them."""
    names = (*CONFLICTING_COLUMNS, *extra_columns)
    assert tuple(df.columns[-len(names) :]) == names
    rows = collect_rows(df)
    assert all(row[-len(names) :] == names for row in rows)
    return [row[: -len(names)] for row in rows]


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return collect_rows(
        pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    )
