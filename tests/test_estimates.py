"""Check each estimate against its error bound, using enough data to saturate the sketches."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from termloom.queries import estimates
from tests import brute_force
from tests.comparing import collect_rows
from tests.sample_data import BASE_TIMESTAMP, generate_text, write_tables


@pytest.fixture(scope="module")
def wide_tables(tables):
    rng = random.Random(2)

    def random_text(n_words):
        return " ".join(
            f"w{int(rng.paretovariate(0.15)) % 400_000}" for _ in range(n_words)
        )

    extra_files = [
        (
            f"wide{n}",
            f"wide{n % 3}",
            BASE_TIMESTAMP,
            f"{random_text(40)} {generate_text(rng)}",
        )
        for n in range(9_000)
    ]
    extra_lines = [
        ("wide.txt", "input1", line_no, random_text(100)) for line_no in range(3_000)
    ]
    extra_requests = [
        (1_000 + i, BASE_TIMESTAMP, BASE_TIMESTAMP, random_text(5))
        for i in range(2_000)
    ]
    return tables | {
        "corpus_files": tables["corpus_files"] + extra_files,
        "text_lines": tables["text_lines"]
        + extra_lines
        + [("mute.txt", "wordless", 1, "the")],
        "search_requests": tables["search_requests"] + extra_requests,
    }


@pytest.fixture(scope="module")
def wide_dir(wide_tables, tmp_path_factory):
    return write_tables(wide_tables, tmp_path_factory.mktemp("wide"))


def test_vocabulary_sizes(spark, wide_tables, wide_dir):
    groups = defaultdict(list)
    stopwords = brute_force.stop_entries(wide_tables)
    for _, collection, modified_at, text in wide_tables["corpus_files"]:
        terms = brute_force.terms(text, "split", stopwords)
        for key in (
            ("collection", collection or "unfiled"),
            ("month", f"{modified_at:%Y-%m}"),
            ("all", "all"),
        ):
            groups[key].append(terms)

    actual = collect_rows(estimates.vocabulary_size_approx(spark, wide_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(docs)) for key, docs in groups.items()
    )
    for scope, label, _, n_terms in actual:
        exact_count = len(set().union(*groups[scope, label]))
        assert abs(n_terms - exact_count) <= 0.03 * exact_count


def test_collection_overlaps(spark, wide_tables, wide_dir):
    vocabularies = defaultdict(set)
    stopwords = brute_force.stop_entries(wide_tables)
    for _, collection, _, text in wide_tables["corpus_files"]:
        vocabularies[collection or "unfiled"].update(
            brute_force.terms(text, "strip", stopwords)
        )

    actual = collect_rows(estimates.collection_overlap_approx(spark, wide_dir))
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(vocabularies), 2)
    )
    for left, right, n_intersection, n_union in actual:
        intersection = vocabularies[left] & vocabularies[right]
        union = vocabularies[left] | vocabularies[right]
        assert max(
            abs(n_intersection - len(intersection)), abs(n_union - len(union))
        ) <= 0.03 * len(union)
        assert (
            0 <= n_intersection <= (n_union if "wordless" not in (left, right) else 0)
        )


def test_frequent_words(spark, wide_tables, wide_dir):
    counts = defaultdict(Counter)
    stopwords = brute_force.stop_entries(wide_tables)
    for _, folder, _, line in wide_tables["text_lines"]:
        counts[folder].update(brute_force.terms(line, "strip", stopwords))
    totals = {folder: counter.total() for folder, counter in counts.items()}

    actual = collect_rows(estimates.frequent_words_approx(spark, wide_dir))
    frequent = {
        (folder, term)
        for folder, counter in counts.items()
        for term in counter
        if counter[term] >= totals[folder] / 1_000
    }
    assert frequent <= {row[:2] for row in actual}
    for folder, term, occurrences, n_tokens in actual:
        assert n_tokens == totals[folder]
        assert abs(occurrences - counts[folder][term]) <= n_tokens * 0.0002
        assert counts[folder][term] >= n_tokens * 0.0006


def test_document_frequencies(spark, wide_tables, wide_dir):
    doc_freqs = Counter(
        term
        for vector in brute_force.corpus_index(wide_tables).values()
        for term in vector
    )
    words = set().union(
        *(brute_force.parse_words(row[3]) for row in wide_tables["search_requests"])
    )

    actual = collect_rows(estimates.document_frequency_approx(spark, wide_dir))
    assert sorted(word for word, _, _ in actual) == sorted(words)
    assert {n_postings for _, _, n_postings in actual} == {doc_freqs.total()}
    assert all(
        doc_freqs[word] <= estimate <= len(wide_tables["corpus_files"])
        for word, estimate, _ in actual
    )
    error_bound = math.ceil(doc_freqs.total() / 50_000)
    assert sum(
        estimate - doc_freqs[word] > error_bound for word, estimate, _ in actual
    ) <= 0.01 * len(actual)


def test_score_quantiles(spark, wide_tables, wide_dir):
    vectors = brute_force.corpus_index(wide_tables)
    queries = brute_force.saved_queries(wide_tables)
    scores = {
        name: list(brute_force.scores(vectors, words).values())
        for name, words in queries.items()
    }

    actual = collect_rows(estimates.score_quantiles_approx(spark, wide_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (name, len(values)) for name, values in scores.items() if values
    )
    for name, n_matches, *quantiles, max_score in actual:
        assert max_score == pytest.approx(max(scores[name]))
        for probability, estimate in zip(estimates.SCORE_QUANTILES.values(), quantiles):
            min_rank = 1 + sum(score < estimate - 1e-12 for score in scores[name])
            max_rank = sum(score <= estimate + 1e-12 for score in scores[name])
            tolerance = 0.005 * n_matches + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_matches
                <= max_rank + tolerance
            )
