import random
from collections import Counter

import numpy as np

from termloom.llm import queries
from termloom.llm.token_counts import (
    corpus_totals,
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_suffix_sums,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


def reference_histogram(lengths):
    for length, n_docs in Counter(lengths).items():
        tail_lengths = [n for n in lengths if n >= length]
        quantile = sum(n <= length for n in lengths) / len(lengths)
        truncated_total = sum(min(n, length) for n in lengths)
        yield length, n_docs, len(tail_lengths), sum(tail_lengths), len(lengths), sum(
            lengths
        ), quantile, truncated_total


def test_histogram_statistics_match_brute_force(spark):
    rng = random.Random(1)
    lengths = [
        3,
        3,
        255,
        256,
        257,
        5_000_000_000,
        *[40] * 94,
        *(rng.randrange(5, 2_000) for _ in range(100)),
    ]
    histogram = with_suffix_sums(
        frame(spark, Counter(lengths).items(), "n_tokens bigint, n_docs bigint")
    )
    assert_same_rows(histogram, reference_histogram(lengths))
    assert_same_rows(corpus_totals(histogram), [(200, sum(lengths), max(lengths))])

    limits = [0, 1, 3, 39, 40, 41, 256, 1_024, 5_000_000_000, 2**62]
    expected = [
        (limit, sum(min(n, limit) for n in lengths), sum(n > limit for n in lengths))
        for limit in limits
    ]
    assert_same_rows(truncated_totals(histogram, limits), expected)

    probabilities = [0.0, 0.01, 0.25, 0.5, 0.75, 0.999, 1.0]
    expected = [
        (p, int(np.quantile(lengths, p, method="inverted_cdf"))) for p in probabilities
    ]
    assert_same_rows(length_quantiles(histogram, probabilities), expected)


def test_edge_case_rows(spark, piece_model, library_model):
    texts = [None, "", "twice", "twice", generate_text(2, 200_000)]
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]), "n_tokens", "n_docs", "band"
    )
    lengths = [len(library_model.encode(text or "")) for text in texts]
    assert_same_rows(length_histogram(docs, piece_model), reference_histogram(lengths))


def test_empty_input(spark, piece_model):
    histogram = length_histogram(frame(spark, []), piece_model)
    assert histogram.count() == length_quantiles(histogram, [0.5]).count() == 0
    assert_same_rows(corpus_totals(histogram), [(0, 0, 0)])


def test_query_matches_library(spark, small_dir, library_model):
    lengths = [
        len(library_model.encode(text))
        for (text,) in read_table_rows(small_dir, "documents", "text")
    ]
    assert_same_rows(
        queries.token_length_histogram(spark, small_dir), reference_histogram(lengths)
    )
