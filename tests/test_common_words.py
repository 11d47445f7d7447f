from collections import Counter

from pyspark.sql import functions as F

from termloom import common_word_totals, common_words, tokenize
from termloom.queries.single_search import DEFAULT_STOPWORDS
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows

STOPWORDS = ("the", "a", "of", "don't")
LEFT_TEXT = "The cat sat. The cat ran!\nA dog, a dog, a dog; don't."
RIGHT_TEXT = "Cat and dog and cat and cat.\nDog ran; don't stop."


def lines(spark, *texts):
    return spark.createDataFrame([(text,) for text in texts], "text string")


def test_matches_hand_computed_example(spark):
    common = common_words(
        lines(spark, LEFT_TEXT, None), lines(spark, RIGHT_TEXT), STOPWORDS
    )
    assert collect_rows(common) == [("cat", 2), ("dog", 2), ("dont", 1), ("ran", 1)]
    assert collect_rows(common_word_totals(common)) == [(4, 6)]


def test_totals_are_zero_without_common_words(spark):
    assert collect_rows(
        common_word_totals(common_words(lines(spark, "cat"), lines(spark)))
    ) == [(0, 0)]


def test_common_words_match_multiset_intersection(spark, tables):
    left, right = (
        lines(spark, *(row[3] for row in tables["text_lines"][start::2]))
        for start in (0, 1)
    )
    intersection = collect_rows(
        tokenize(left, "strip")
        .intersectAll(tokenize(right, "strip"))
        .groupBy("term")
        .count()
    )
    assert_same_rows(common_words(left, right), intersection)
    assert_same_rows(common_words(right, left), intersection)


def test_identical_inputs_return_all_word_counts(spark):
    text_df = lines(spark, LEFT_TEXT)
    assert_same_rows(
        common_words(text_df, text_df),
        Counter(brute_force.terms(LEFT_TEXT, "strip")).items(),
    )


def test_known_overlap_in_documents_table(spark, data_root):
    documents = spark.read.parquet(str(data_root / "sf0.01" / "documents.parquet"))
    source_dfs = [
        documents.filter(F.col("source") == source) for source in ("src0", "src1")
    ]
    common = collect_rows(common_words(*source_dfs, DEFAULT_STOPWORDS))
    assert common[:3] == [("|", 389), ("en", 106), ("er", 56)]
    assert (len(common), sum(count for _, count in common)) == (2_270, 6_128)
