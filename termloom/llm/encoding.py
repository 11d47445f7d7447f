"""SentencePiece encoding and decoding for DataFrames, matching the output of the sentencepiece library.

Rows are processed independently, without truncation or a shuffle. Row IDs are ignored, duplicate
rows are preserved and empty input gives empty output. A null or empty text encodes to no token IDs,
and a null or empty ID array decodes to an empty string.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.piece_model import IDS_TYPE, PieceModel
from termloom.llm.workers import (
    ArrayFunction,
    map_texts,
    map_values,
    with_struct_fields,
)

ROUND_TRIP_TYPE = pa.struct({"token_ids": IDS_TYPE, "decoded": pa.string()})


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids``, the encoding of ``text`` without BOS or EOS tokens."""
    return docs.withColumn(
        "token_ids",
        map_texts(
            docs.sparkSession, _bind_model(docs, model, PieceModel.encode), IDS_TYPE
        ),
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``. Null IDs are skipped; out-of-vocabulary IDs raise an error."""
    token_ids = F.array_compact("token_ids")
    decoded = map_values(
        df.sparkSession,
        _bind_model(df, model, PieceModel.decode),
        token_ids,
        pa.string(),
    )
    return df.withColumn("decoded", decoded)


def encode_and_decode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Compute ``decode(encode(docs))`` in a single round trip to the Python workers."""
    round_trip = map_texts(
        docs.sparkSession, _bind_model(docs, model, _round_trip), ROUND_TRIP_TYPE
    )
    return with_struct_fields(docs, round_trip, ROUND_TRIP_TYPE)


def count_tokens(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``n_tokens``, the token count of ``text``. The token IDs never leave the Python workers."""
    return docs.withColumn(
        "n_tokens",
        map_texts(docs.sparkSession, _bind_model(docs, model, _lengths), pa.int64()),
    )


def _bind_model(
    df: DataFrame,
    model: PieceModel,
    function: Callable[[PieceModel, pa.Array], pa.Array],
) -> ArrayFunction:
    """Bind a function to the model. Only the model file is broadcast, and workers reuse their caches across tasks."""
    model_bc = df.sparkSession.sparkContext.broadcast(model)
    return lambda values: function(model_bc.value, values)


def _round_trip(model: PieceModel, texts: pa.StringArray) -> pa.StructArray:
    token_ids = model.encode(texts)
    return pa.StructArray.from_arrays(
        [token_ids, model.decode(token_ids)], type=ROUND_TRIP_TYPE
    )


def _lengths(model: PieceModel, texts: pa.StringArray) -> pa.Array:
    return model.encode(texts).value_lengths().cast(pa.int64())
