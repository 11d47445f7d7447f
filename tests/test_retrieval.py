"""Verify that optimized retrieval operators match the brute-force reference results."""

import random
from collections import Counter

import pytest

from termloom import top_documents
from termloom.operators.bitmaps import count_matches, posting_bitmaps
from termloom.operators.joins import materialize_sized
from termloom.operators.spelling import join_within_one_edit
from termloom.queries import batch_search
from termloom.sources.scratch import materialize
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows

VOCABULARY = [f"w{i}" for i in range(150)]
ZIPF_WEIGHTS = [1 / rank for rank in range(1, 151)]


@pytest.fixture(scope="module")
def vectors():
    """Build document vectors with skewed term frequencies.

    A third of the documents are duplicates, and many others have tied weights for one term.
    """
    rng = random.Random(3)
    texts = [
        " ".join(
            rng.choices(VOCABULARY, ZIPF_WEIGHTS, k=rng.choice([1, 2, 12, 30, 30]))
        )
        for _ in range(500)
    ]
    texts += ["w0 w1 w7 w40"] * 300 + [f"w9 own{i // 2}" for i in range(100)]
    return brute_force.index(dict(enumerate(rng.sample(texts, len(texts)))))


@pytest.fixture(scope="module")
def index(spark, vectors):
    doc_freq = Counter(term for vector in vectors.values() for term in vector)
    rows = [
        (doc_id, term, doc_freq[term], weight)
        for doc_id, vector in vectors.items()
        for term, weight in vector.items()
    ]
    return materialize(
        spark.createDataFrame(
            rows, "doc_id bigint, term string, df bigint, weight double"
        ),
        "index",
    )


@pytest.fixture(scope="module")
def asked():
    rng = random.Random(4)
    random_queries = [
        set(
            rng.choices(
                VOCABULARY,
                rng.choice([ZIPF_WEIGHTS, None]),
                k=rng.choice([1, 2, 2, 3, 3, 12]),
            )
        )
        for _ in range(300)
    ]
    return dict(
        enumerate(
            [
                *random_queries,
                {"unknown"},
                {"unknown", "w0"},
                {"w7", "w40"},
                {"w9", "own3"},
                {"own4"},
            ]
        )
    )


@pytest.fixture(scope="module")
def queries(spark, asked):
    rows = [(query_id, term) for query_id, terms in asked.items() for term in terms]
    return materialize_sized(
        spark.createDataFrame(rows, "query_id bigint, term string"), "queries"
    )


def reference_top_k(vectors, terms_by_query, k):
    rankings = {
        query_id: brute_force.rank_documents(vectors, terms)[:k]
        for query_id, terms in terms_by_query.items()
    }
    return [
        (rank, query_id, doc_id, score)
        for query_id, ranking in rankings.items()
        for rank, doc_id, score in ranking
    ]


@pytest.mark.parametrize("shuffled", [False, True], ids=["broadcast", "shuffled"])
def test_match_counts_are_exact(vectors, index, asked, queries, request, shuffled):
    if shuffled:
        request.getfixturevalue("little_memory")
    expected_counts = {
        query_id: len(brute_force.scores(vectors, terms))
        for query_id, terms in asked.items()
    }
    assert_same_rows(
        count_matches(posting_bitmaps(index), queries),
        [row for row in expected_counts.items() if row[1]],
    )


def test_match_counts_across_full_bitmap_blocks(spark):
    terms_expr = "array('all', 'mod3=' || id % 3, 'mod5=' || id % 5)"
    bitmaps_df = posting_bitmaps(
        spark.range(3_000).selectExpr("id AS doc_id", f"explode({terms_expr}) AS term")
    )
    rows = [(1, "all"), (1, "mod3=0"), (2, "mod3=0"), (2, "mod5=0")]
    queries_df = spark.createDataFrame(rows, "query_id int, term string")
    assert_same_rows(count_matches(bitmaps_df, queries_df), [(1, 3_000), (2, 1_400)])


def test_pruned_index_scores_are_within_tolerance(spark, tables, sample_dir):
    vectors = brute_force.corpus_index(tables)
    tolerance = batch_search.PRUNING_TOLERANCE
    assert any(
        weight < tolerance for vector in vectors.values() for weight in vector.values()
    )
    hits = collect_rows(batch_search.search_pruned_index(spark, sample_dir))
    for query_name, terms in brute_force.saved_queries(tables).items():
        exact_scores = brute_force.scores(vectors, terms)
        lower_bounds = {
            doc_id: score - tolerance * len(vectors[doc_id].keys() & set(terms))
            for doc_id, score in exact_scores.items()
        }
        pruned_scores = {
            doc_id: score
            for query, _, doc_id, score in sorted(hits)
            if query == query_name
        }
        assert list(pruned_scores.values()) == pytest.approx(
            sorted(pruned_scores.values(), reverse=True)
        )
        assert all(
            lower_bounds[doc_id] - 1e-9 <= score <= exact_scores[doc_id] + 1e-9
            for doc_id, score in pruned_scores.items()
        )
        cutoff_score = (
            min(pruned_scores.values())
            if len(pruned_scores) == batch_search.HITS_PER_QUERY
            else 0
        )
        assert all(
            lower_bounds[doc_id] <= cutoff_score + 1e-6
            for doc_id in exact_scores.keys() - pruned_scores.keys()
        )


def test_join_within_one_edit_matches_brute_force(spark):
    rng, alphabet = random.Random(5), "abé日😀"

    def generate_edits(word):
        splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
        return {
            head + char + suffix
            for head, tail in splits
            for char in ["", *alphabet]
            for suffix in (tail, tail[1:])
        }

    terms = {
        "".join(rng.choices(alphabet, k=rng.choice([1, 2, 3, 4, 31, 32, 33, 70])))
        for _ in range(300)
    }
    one_edit_words = {
        rng.choice(sorted(generate_edits(term)))
        for term in sorted(terms)
        for _ in range(3)
    }
    words = (
        one_edit_words
        | {rng.choice(sorted(generate_edits(word))) for word in sorted(one_edit_words)}
    ) - {""}
    matches_df = join_within_one_edit(
        spark.createDataFrame([(word,) for word in words], "word string"),
        spark.createDataFrame([(term,) for term in terms], "term string"),
    )
    expected = {(word, term) for word in words for term in generate_edits(word) & terms}
    assert set(collect_rows(matches_df.select("word", "term"))) == expected
