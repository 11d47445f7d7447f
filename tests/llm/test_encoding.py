import hashlib
import pickle
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import queries
from termloom.llm.encoding import decode, encode, encode_and_decode
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "<s> <0x41> </s><unk>",
    "a\u2581b",
    "\x00\r\n\t",
    "😀𝔘\ufffd",
]
EDGE_CASE_TEXTS += ["ab" * 30_000, generate_text(1, 200_000)]


def assert_matches_library(texts, piece_model, library_model):
    ids = piece_model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library_model.encode(text) for text in texts]
    assert piece_model.decode(ids).to_pylist() == [
        library_model.decode(token_ids) for token_ids in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.text(max_size=30) | st.text("  \u2581thein=-.\né語", max_size=80), max_size=5
    )
)
def test_encode_matches_library_for_arbitrary_text(piece_model, library_model, texts):
    assert_matches_library(texts, piece_model, library_model)


def test_merge_ties_in_repeated_characters_match_library(piece_model, library_model):
    texts = [
        f"{prefix}{char * length}the"
        for char in " =-*.a0"
        for length in range(70)
        for prefix in ("", "x")
    ]
    assert_matches_library(texts, piece_model, library_model)


def test_single_and_concatenated_pieces_match_library(piece_model, library_model):
    pieces = [
        library_model.id_to_piece(piece_id) for piece_id in range(len(library_model))
    ]
    rng = random.Random(0)
    concatenated = [
        "".join(rng.choices(pieces, k=4)).replace("\u2581", "") for _ in range(5_000)
    ]
    assert_matches_library(
        pieces + concatenated, pickle.loads(pickle.dumps(piece_model)), library_model
    )


@settings(deadline=None, max_examples=500)
@given(
    lists=st.lists(
        st.lists(
            st.integers(0, 300) | st.sampled_from([1, 2, 198, 172, 28705]), max_size=8
        ),
        max_size=4,
    )
)
def test_decode_matches_library_for_arbitrary_ids(piece_model, library_model, lists):
    decoded = piece_model.decode(pa.array(lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [library_model.decode(ids) for ids in lists]


def test_decode_rejects_out_of_range_ids(piece_model):
    with pytest.raises(ValueError, match="from 0 to 31999"):
        piece_model.decode(pa.array([[32_000]], pa.list_(pa.int32())))


def test_edge_case_rows(spark, piece_model, library_model):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [(1, "twice")] * 2
    docs = with_conflicting_columns(frame(spark, rows), "token_ids", "decoded")
    expected = [
        (doc_id, ids := library_model.encode(text or ""), library_model.decode(ids))
        for doc_id, text in rows
    ]
    for result in (
        decode(encode(docs, piece_model), piece_model),
        encode_and_decode(docs, piece_model),
    ):
        assert result.columns == docs.columns
        assert_same_rows(result.select("doc_id", "token_ids", "decoded"), expected)


def test_null_ids_and_empty_input(spark, piece_model):
    token_ids_df = frame(
        spark, [(None,), ([],), ([272, None, 272],)], "token_ids array<int>"
    )
    assert_same_rows(
        decode(token_ids_df, piece_model).select("decoded"),
        [("",), ("",), ("the the",)],
    )
    assert encode_and_decode(frame(spark, []), piece_model).collect() == []


def test_query_matches_library(spark, small_dir, library_model):
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        ids = library_model.encode(text)
        hash_inputs = (",".join(map(str, ids)), library_model.decode(ids))
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert_same_rows(queries.encoding_digests(spark, small_dir), expected)
