import math

import pytest
from pyspark.sql import functions as F

from termloom import (
    Corpus,
    build_index,
    document_count,
    document_norm,
    document_postings,
    load_index,
    normalize,
    relevance,
    relevance_by_query,
    save_index,
    search,
    tfidf,
    union_postings,
)
from termloom.queries import single_search
from tests import brute_force
from tests.comparing import assert_same_rows

STOPWORDS = ("the", "a", "of", "don't")
FRUIT_TEXTS = [
    "apple apple banana",
    "banana cherry",
    "The cherry, cherry; cherry date",
    "the, date",
    "",
]


def corpus(spark, texts):
    return spark.createDataFrame(
        list(enumerate(texts, 1)), "doc_id bigint, text string"
    )


def collect_ranked_scores(ranked_df):
    return [
        (doc_id, round(score, 6)) for _, doc_id, score in sorted(ranked_df.collect())
    ]


def test_tfidf_weights_match_hand_computed_values(spark):
    docs_df = corpus(spark, FRUIT_TEXTS)
    tfidf_df = tfidf(
        document_postings(docs_df, "split", STOPWORDS), document_count(docs_df)
    )
    index_df = normalize(tfidf_df).drop("tf", "df")
    joined_df = tfidf_df.join(document_norm(tfidf_df), "doc_id").join(
        index_df, ["doc_id", "term"]
    )
    rounded_cols = [F.round(column, 6) for column in ("tfidf", "norm", "weight")]
    assert_same_rows(
        joined_df.select("doc_id", "term", "tf", "df", *rounded_cols),
        [
            (1, "apple", 2, 1, 2.725015, 2.874943, 0.947850),
            (1, "banana", 1, 2, 0.916291, 2.874943, 0.318716),
            (2, "banana", 1, 2, 0.916291, 1.295831, 0.707107),
            (2, "cherry", 1, 2, 0.916291, 1.295831, 0.707107),
            (3, "cherry", 3, 2, 1.922939, 2.130090, 0.902750),
            (3, "date", 1, 2, 0.916291, 2.130090, 0.430165),
            (4, "date", 1, 2, 0.916291, 1.851993, 0.494759),
            (4, "the", 1, 1, 1.609438, 1.851993, 0.869030),
        ],
    )


@pytest.mark.parametrize(
    ("profile", "expected"),
    [
        ("split", [(3, 1.332915), (1, 0.947850), (2, 0.707107), (4, 0.494759)]),
        ("split_ascii", [(3, 1.332915), (4, 1.0), (1, 0.947850), (2, 0.707107)]),
    ],
)
def test_ranking_matches_hand_computed_scores(spark, profile, expected):
    assert (
        collect_ranked_scores(
            search(
                corpus(spark, FRUIT_TEXTS),
                ["apple", "cherry", "date"],
                STOPWORDS,
                profile,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    ("texts", "query", "expected"),
    [
        pytest.param(
            ["cat", "cat dog"],
            ["cat"],
            [(1, 0.0), (2, 0.0)],
            id="a term in every document still matches",
        ),
        pytest.param(
            ["cat", "cat dog", "cat dog"],
            ["dog", "dog", "DOG", "zzz"],
            [(2, 1.0), (3, 1.0)],
            id="a tie",
        ),
        pytest.param(
            [None, "cat"], ["cat"], [(2, 1.0)], id="a null text counts as a document"
        ),
        pytest.param(["cat"], [], [], id="no query words"),
        pytest.param([], ["cat"], [], id="no documents"),
    ],
)
def test_search_handles_edge_cases(spark, texts, query, expected):
    assert collect_ranked_scores(search(corpus(spark, texts), query)) == expected


@pytest.mark.parametrize(
    ("ids", "message"), [([1, 1], "1 repeated"), ([1, None], "1 null")]
)
def test_search_rejects_duplicate_or_null_doc_ids(spark, ids, message):
    docs_df = spark.createDataFrame(
        [(doc_id, "cat") for doc_id in ids], "doc_id bigint, text string"
    )
    with pytest.raises(ValueError, match=message):
        search(docs_df, ["cat"])


def test_line_corpus_ranking_matches_full_text_ranking(spark):
    lines_df = corpus(spark, FRUIT_TEXTS).withColumn(
        "text", F.explode(F.split("text", " "))
    )
    expected = brute_force.rank_documents(
        brute_force.index(dict(enumerate(FRUIT_TEXTS, 1))), ["cherry", "the"]
    )
    assert_same_rows(
        search(Corpus.of_lines(lines_df), ["cherry", "the"], n=2), expected[:2]
    )


def test_unioned_postings_match_full_corpus_index(spark):
    docs_df = corpus(spark, FRUIT_TEXTS)
    postings_dfs = [
        document_postings(docs_df.filter(predicate), "split")
        for predicate in ("doc_id <= 2", "doc_id > 2")
    ]
    assert_same_rows(
        normalize(tfidf(union_postings(*postings_dfs), len(FRUIT_TEXTS))),
        build_index(docs_df),
    )


def test_saved_index_is_queryable_in_new_session(spark, tables, tmp_path):
    texts = brute_force.corpus_texts(tables)
    vectors = brute_force.index(texts)
    path = tmp_path / "index [v1]"
    save_index(
        build_index(
            spark.createDataFrame(list(texts.items()), "doc_id string, text string")
        ),
        path,
    )
    new_session = spark.newSession()
    index_df = load_index(new_session, path)

    squared_norms_df = index_df.groupBy("doc_id").agg(F.sum(F.col("weight") ** 2))
    assert_same_rows(
        squared_norms_df,
        [(doc_id, 1.0) for doc_id, vector in vectors.items() if vector],
    )
    assert_same_rows(
        relevance(index_df, ["seaa", "x=1"]),
        brute_force.scores(vectors, ["seaa", "x=1"]).items(),
    )
    queries_df = new_session.createDataFrame(
        [(1, "seaa"), (1, "seab"), (1, "lawa")], "query_id int, term string"
    )
    for row in relevance_by_query(index_df, queries_df).collect():
        assert 0 <= row.score <= math.sqrt(row.n_matched) + 1e-12
    with pytest.raises(FileExistsError):
        save_index(index_df, path)


@pytest.mark.parametrize(
    ("scale", "n_matches", "best"),
    [
        ("sf0.001", 74, [(91, 0.164161), (175, 0.134880), (126, 0.110805)]),
        ("sf0.01", 352, [(430, 0.119677), (191, 0.116862), (28, 0.116027)]),
    ],
)
def test_documents_table_ranking_matches_known_results(
    spark, data_root, scale, n_matches, best
):
    ranking = collect_ranked_scores(
        single_search.rank_documents(spark, str(data_root / scale))
    )
    assert (len(ranking), ranking[:3]) == (n_matches, best)
