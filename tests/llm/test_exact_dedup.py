import hashlib

import pytest

from termloom.llm import exact_dedup, queries
from termloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from termloom.llm.expressions import ascii_lower
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.llm.samples import (
    frame,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

LONG_TEXT = generate_text("long", 300_000)
EDGE_CASE_DOCS = [
    (1, "Same"),
    (2, "same"),
    (3, "Same"),
    (None, "Same"),
    (4, None),
    (5, ""),
    (6, "twice"),
    (6, "twice"),
    (7, "same"),
    (7, "one id, two texts"),
    (None, "no id"),
    (8, "É"),
    (9, "é"),
    (10, LONG_TEXT),
    (11, LONG_TEXT),
    (12, LONG_TEXT + "."),
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_keeps_smallest_id_by_default(spark):
    result_df = find_exact_duplicates(
        with_conflicting_columns(frame(spark, EDGE_CASE_DOCS))
    )
    expected = [
        (1, 1, 3, True),
        (2, 2, 2, True),
        (3, 1, 3, False),
        (None, 1, 3, False),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 2, True),
        (6, 6, 2, False),
        (7, 2, 2, False),
        (7, 7, 1, True),
        (None, None, 1, True),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (10, 10, 2, True),
        (11, 10, 2, False),
        (12, 12, 1, True),
    ]
    assert_same_rows(
        result_df,
        [
            (*row, sha256(text or ""))
            for row, (_, text) in zip(expected, EDGE_CASE_DOCS)
        ],
    )


def test_deduplicates_with_normalizer_keeping_largest_id(spark):
    deduplicated_df = drop_exact_duplicates(
        with_conflicting_columns(frame(spark, EDGE_CASE_DOCS)),
        ascii_lower,
        keep="largest",
    )
    expected = [
        (7, "same"),
        (5, ""),
        (6, "twice"),
        (7, "one id, two texts"),
        (None, "no id"),
        (8, "É"),
        (9, "é"),
    ]
    assert_same_rows(
        check_and_drop_conflicting_columns(deduplicated_df),
        [*expected, (11, LONG_TEXT), (12, LONG_TEXT + ".")],
    )


def test_hash_collisions_and_hot_key_without_broadcast(
    spark, monkeypatch, little_memory
):
    monkeypatch.setattr(exact_dedup, "HASH_BYTES", 1)
    docs = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 700}")
        for doc_id in range(1_500)
    ]
    min_id_by_text = {text: doc_id for doc_id, text in reversed(docs)}
    assert_same_rows(
        drop_exact_duplicates(frame(spark, docs)),
        [(doc_id, text) for text, doc_id in min_id_by_text.items()],
    )


def test_empty_input(spark):
    assert find_exact_duplicates(frame(spark, [])).count() == 0


def test_rejects_unknown_keep_strategy(spark):
    with pytest.raises(ValueError, match="smallest"):
        find_exact_duplicates(frame(spark, []), keep="newest")


def test_query_matches_reference_sql(spark, small_dir):
    assert_matches_sql(
        queries.exact_copies(spark, small_dir), queries.EXACT_DUPLICATES_SQL, small_dir
    )
