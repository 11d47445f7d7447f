"""Test report queries against hand-computed results on small input tables."""

from math import log, sqrt

import pytest

from termloom.queries import audits, batch_search, indexing, overlap, single_search
from tests.comparing import assert_same_rows
from tests.sample_data import BASE_TIMESTAMP, write_tables

# Each term occurs once in two of the four files, so every term in a file with n terms has weight 1 / sqrt(n).
INV_SQRT_3 = 1 / sqrt(3)
TABLES = {
    "corpus_files": [
        ("a", "pets", BASE_TIMESTAMP, "Cat"),
        ("b", "pets", BASE_TIMESTAMP, "fox\r\n\r\nthe dog, cat\neel"),
        ("c", None, BASE_TIMESTAMP, "dog\reel\nfox"),
        ("d", "pets", BASE_TIMESTAMP, None),
    ],
    "stop_words": [(1, "the")],
    "query_lines": [
        *(("query.txt", *line) for line in enumerate(["cat", "dog", "cat", "Eel"], 1)),
        ("cat.txt", 1, "cat"),
        ("owl.txt", 1, "owl"),
    ],
    "judgments": [
        *(
            (judgment_id, "query.txt", *judgment)
            for judgment_id, judgment in enumerate(zip("abbcdz", [1, 2, 0, 2, 2, 2]))
        ),
        (8, "cat.txt", "a", None),
        (9, "owl.txt", "a", 2),
    ],
    "file_changes": [
        (1, "a", "delete", BASE_TIMESTAMP, BASE_TIMESTAMP, None, None),
        (2, "e", "put", BASE_TIMESTAMP, BASE_TIMESTAMP, None, "dog owl"),
        (3, "b", "touch", BASE_TIMESTAMP, BASE_TIMESTAMP, None, None),
    ],
    "text_lines": [
        ("x", "input1", 1, "cat dog cat"),
        ("x", "input1", 2, "Cat, the eel"),
        ("y", "input2", 1, "dog dog cat"),
        ("z", "input2", 1, "the"),
    ],
    "text_pairs": [
        (1, "x", "y"),
        (2, "y", "x"),
        (3, "x", "x"),
        (4, "z", "z"),
        (5, "x", None),
        (6, "X", "y"),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(TABLES, tmp_path_factory.mktemp("worked"))


def make_corpus_rows(*texts):
    return [(f"f{i}", None, BASE_TIMESTAMP, text) for i, text in enumerate(texts)]


def test_search_snippets(spark, folder):
    expected = [
        ("query.txt", 1, "a", 1.0, 1, "Cat"),
        ("query.txt", 2, "b", 1.0, 3, "the dog, cat"),
        ("query.txt", 3, "c", INV_SQRT_3, 1, "dog"),
        ("cat.txt", 1, "a", 1.0, 1, "Cat"),
        ("cat.txt", 2, "b", 0.5, 3, "the dog, cat"),
    ]
    assert_same_rows(batch_search.search_snippets(spark, folder), expected)


def test_search_explain(spark, folder):
    expected = [
        ("a", "cat", 1, 2, 1.0, 1.0, 1.0),
        ("b", "cat", 1, 2, 0.5, 1.0, 0.5),
        ("b", "dog", 1, 2, 0.5, 1.0, 0.5),
        ("c", "dog", 1, 2, INV_SQRT_3, INV_SQRT_3, 1.0),
    ]
    assert_same_rows(single_search.search_explain(spark, folder), expected)


def test_search_facets(spark, folder):
    expected = [
        ("query.txt", "pets", 2, 2 / 3, 1.0, 1.0),
        ("query.txt", "unfiled", 1, 1.0, INV_SQRT_3, INV_SQRT_3),
        ("cat.txt", "pets", 2, 2 / 3, 0.75, 1.0),
    ]
    assert_same_rows(batch_search.search_facets(spark, folder), expected)


def test_related_terms(spark, folder):
    expected = [
        ("query.txt", rank, term, 1 / 2 + 1 / 3, 2)
        for rank, term in enumerate(["eel", "fox"], 1)
    ]
    expected += [
        ("cat.txt", rank, term, 1 / 4, 1)
        for rank, term in enumerate(["dog", "eel", "fox"], 1)
    ]
    assert_same_rows(batch_search.related_terms(spark, folder), expected)


def test_search_feedback(spark, folder):
    expansion_terms = {"query.txt": ["eel", "fox"], "cat.txt": ["dog", "eel", "fox"]}
    hits = [(1, "b", 2.0), (2, "c", sqrt(3)), (3, "a", 1.0)]
    expected = [
        (query, *hit, terms) for query, terms in expansion_terms.items() for hit in hits
    ]
    assert_same_rows(batch_search.search_feedback(spark, folder), expected)


def test_ranking_evaluation(spark, folder):
    expected = [
        ("query.txt", 3, 0.2, (1 / 2 + 2 / 3 + 0) / 3),
        ("cat.txt", 0, 0.0, None),
        ("owl.txt", 1, 0.0, 0.0),
    ]
    assert_same_rows(batch_search.ranking_evaluation(spark, folder), expected)


def test_ranking_drift(spark, folder):
    rank_changes = {
        "query.txt": [("a", 1, None), ("b", 2, 1), ("c", 3, 2), ("e", None, 3)],
        "cat.txt": [("a", 1, None), ("b", 2, 1)],
        "owl.txt": [("e", None, 1)],
    }
    expected = [
        (query, *change) for query in rank_changes for change in rank_changes[query]
    ]
    assert_same_rows(batch_search.ranking_drift(spark, folder), expected)


def test_pair_overlap_summary(spark, folder):
    expected = [
        (1, "ok", 2, 2, 2 / 6),
        (2, "ok", 2, 2, 2 / 6),
        (3, "ok", 3, 5, 1.0),
        (4, "ok", 0, 0, 0.0),
    ]
    expected += [(pair_id, "missing_input", None, None, None) for pair_id in (5, 6)]
    assert_same_rows(overlap.pair_overlap_summary(spark, folder), expected)


def test_word_keyness(spark, folder):
    # The first input has five of the eight tokens, so its expected count for each word is 5/8 of that word's total.
    expected = [
        ("cat", 3, 1, 2 * (3 * log(3 / 2.5) + log(1 / 1.5))),
        ("dog", 1, 2, -2 * (log(8 / 15) + 2 * log(16 / 9))),
        ("eel", 1, 0, 2 * log(8 / 5)),
    ]
    assert_same_rows(overlap.word_keyness(spark, folder), expected)


def test_stop_list_audit(spark, tmp_path):
    tables = {
        "corpus_files": make_corpus_rows(
            "The the, don't", "(the) state-of-the-art of", None
        ),
        "stop_words": list(
            enumerate(["the", "don't", "dont", "of", "The", "", "the"], 1)
        ),
    }
    expected = [
        ("the", 3, 1, 3),
        ("don't", 0, 1, 0),
        ("dont", 1, 0, 0),
        ("of", 1, 1, 1),
    ]
    expected += [("The", 0, 0, 0), ("", 0, 0, 0)]
    assert_same_rows(
        audits.stop_list_audit(spark, write_tables(tables, tmp_path)), expected
    )


def test_stop_list_impact(spark, tmp_path):
    # Only "common" occurs in at least 20% of the files. Once it is a stopword, it is indexed only
    # where a trailing comma prevents the stopword match.
    tables = {
        "corpus_files": make_corpus_rows(
            "common rare", "common", "common,", *"abcdefg"
        ),
        "query_lines": [
            ("both.txt", 1, "common"),
            ("both.txt", 2, "rare"),
            ("none.txt", 1, "owl"),
        ],
    }
    expected = [("both.txt", 3, 2, 2), ("none.txt", 0, 0, 0)]
    assert_same_rows(
        audits.stop_list_impact(spark, write_tables(tables, tmp_path)), expected
    )


def test_search_phrases(spark, tmp_path):
    query_texts = [
        "Cat dog",
        "cat, the dog",
        "cat cat",
        "dog eel cat",
        "cat owl",
        "cat",
        None,
    ]
    tables = {
        "corpus_files": make_corpus_rows(
            "cat cat cat the\ndog", "dog x x cat eel dog x cat", "dog"
        ),
        "stop_words": [(1, "the")],
        "search_requests": [
            (request_id, BASE_TIMESTAMP, BASE_TIMESTAMP, text)
            for request_id, text in enumerate(query_texts)
        ],
    }
    expected = [
        ("cat dog", "f0", 1, 2, 3),
        ("cat dog", "f1", 0, 3, 4),
        ("cat cat", "f0", 2, 1, 1),
        ("cat cat", "f1", 0, 1, 4),
        ("dog eel cat", "f1", 0, 3, 4),
    ]
    assert_same_rows(
        batch_search.search_phrases(spark, write_tables(tables, tmp_path)), expected
    )


def test_index_retention(spark, tmp_path):
    def timestamp_on(day):
        return BASE_TIMESTAMP.replace(day=day)

    changes = [
        (1, "f0", "delete", timestamp_on(6), timestamp_on(6), None, None),
        (2, "f2", "put", timestamp_on(14), timestamp_on(15), None, "dog eel"),
        (
            3,
            "f0",
            "put",
            timestamp_on(5),
            timestamp_on(22),
            None,
            "older than its deletion",
        ),
        (4, "f1", "put", timestamp_on(25), timestamp_on(25), None, None),
    ]
    tables = {"corpus_files": make_corpus_rows("cat", "dog"), "file_changes": changes}
    expected = [(2, "f1", 1, 0.0), (3, "f1", 1, 0.0), (3, "f2", 2, log(2))]
    expected += [(4, "f1", 0, 0.0), (4, "f2", 2, sqrt(2) * log(2))]
    assert_same_rows(
        indexing.index_retention(spark, write_tables(tables, tmp_path)), expected
    )
