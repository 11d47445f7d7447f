import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import decontamination, queries
from termloom.llm.containment import ContainmentIndex
from termloom.llm.decontamination import drop_contaminated, find_contamination
from termloom.operators.joins import BROADCAST_CONFIG_KEY
from termloom.session import with_default_settings
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark items. QUESTION has ten shingles.
QUESTION = (
    "Which river flows through both the old capital and the harbour town of Ébor?"
)
PASSAGE = generate_text("passage", 120)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (None, PASSAGE),
    (3, None),
    (4, ""),
    (5, "too few words"),
]

FILLER = generate_text("filler", 150_000)
CONTAMINATED_DOCS = [
    (1, f"{FILLER} {QUESTION} {FILLER}"),
    (2, QUESTION.upper().replace(" ", " —\n")),
    (2, QUESTION.upper().replace(" ", " —\n")),
    (None, QUESTION.removeprefix("Which river ")),
    (3, f"{PASSAGE} {QUESTION}"),
]
CLEAN_DOCS = [
    (3, "too few words"),
    (4, QUESTION.removeprefix("Which river flows ")),
    (5, None),
    (None, ""),
    (6, FILLER),
]


def shingles(text, width=5):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[offset:] for offset in range(width))))


def reference_matches(docs, items, width=5, threshold=0.8):
    items = [
        (item_id, item_shingles)
        for item_id, text in items
        if (item_shingles := shingles(text, width))
    ]
    for doc_id, text in docs:
        doc_shingles = shingles(text, width)
        scores = (
            (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
            for item_id, item_shingles in items
        )
        yield from (
            (doc_id, item_id, containment)
            for item_id, containment in scores
            if containment >= threshold
        )


SMALL_TEXTS = st.lists(
    st.lists(st.sampled_from("abcd"), max_size=60).map(" ".join), max_size=8
)


@settings(deadline=None, max_examples=300)
@given(
    SMALL_TEXTS,
    SMALL_TEXTS,
    st.integers(1, 4),
    st.sampled_from([0.1, 0.5, 0.7, 0.8, 1.0]),
)
def test_containment_index_matches_brute_force(docs, items, width, threshold):
    index = ContainmentIndex(
        pa.array(range(len(items)), pa.int64()),
        pa.array(items, pa.string()),
        width,
        threshold,
    )
    results = index.search(pa.array(docs, pa.string())).to_pylist()
    matches = [
        (doc_id, *match.values())
        for doc_id, doc_matches in enumerate(results)
        for match in doc_matches
    ]
    assert_same_rows(
        matches, reference_matches(enumerate(docs), enumerate(items), width, threshold)
    )


@pytest.mark.parametrize("in_blocks", [False, True])
def test_detects_short_items_in_long_documents_with_edge_case_rows(
    spark, request, in_blocks
):
    if in_blocks:
        request.getfixturevalue("little_memory")
    docs = with_conflicting_columns(
        frame(spark, CONTAMINATED_DOCS + CLEAN_DOCS + CLEAN_DOCS), "items", "item_id"
    )
    benchmark = with_conflicting_columns(
        frame(spark, BENCHMARK_ITEMS, ITEM_SCHEMA), "doc_id"
    )
    expected = [
        (1, 1, 1.0),
        (2, 1, 1.0),
        (2, 1, 1.0),
        (None, 1, 0.8),
        (3, 1, 1.0),
        (3, None, 1.0),
    ]
    assert_same_rows(find_contamination(docs, benchmark), expected)
    assert_same_rows(
        check_and_drop_conflicting_columns(
            drop_contaminated(docs, benchmark), "items", "item_id"
        ),
        CLEAN_DOCS + CLEAN_DOCS,
    )


@pytest.mark.parametrize(("limit", "n_passes"), [(20_000, 1), (4_500, 2)])
def test_large_benchmark_blocks_share_corpus_scans(spark, monkeypatch, limit, n_passes):
    items = [(item_id, generate_text(item_id, 500)) for item_id in range(4)]
    docs = [(item_id, f"{generate_text(-1, 20)} {text}") for item_id, text in items] + [
        (9, generate_text(9, 900))
    ]
    materialized_names = []
    materialize = decontamination.materialize
    monkeypatch.setattr(
        decontamination,
        "materialize",
        lambda *args: materialized_names.append(args[1]) or materialize(*args),
    )
    with with_default_settings(spark, {BROADCAST_CONFIG_KEY: limit}):
        matches_df = find_contamination(
            frame(spark, docs), frame(spark, items, ITEM_SCHEMA)
        )
    assert_same_rows(matches_df, [(item_id, item_id, 1.0) for item_id, _ in items])
    assert (
        materialized_names.count("benchmark-suspects")
        == n_passes
        < materialized_names.count("benchmark-matches")
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            frame(spark, []), frame(spark, BENCHMARK_ITEMS, ITEM_SCHEMA)
        ).count()
        == 0
    )
    assert_same_rows(
        drop_contaminated(
            frame(spark, CONTAMINATED_DOCS), frame(spark, [], ITEM_SCHEMA)
        ),
        CONTAMINATED_DOCS,
    )


def test_query_matches_brute_force(spark, small_dir):
    docs = read_table_rows(small_dir, "documents", "doc_id", "text")
    expected = list(
        reference_matches(
            docs, read_table_rows(small_dir, "benchmark", "item_id", "text")
        )
    )
    assert expected
    assert_same_rows(queries.benchmark_leaks(spark, small_dir), expected)
