"""Approximate queries backed by bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import split_query_words
from termloom.operators import sketches
from termloom.operators.scoring import score_by_query
from termloom.operators.tokens import tokenize
from termloom.operators.weights import document_count
from termloom.queries.inputs import Inputs, format_report
from termloom.sources.scratch import new_scratch_path, store

FREQUENT_SHARE = 0.001
SCORE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct terms per collection, per month and overall, from one stored sketch per collection and month."""
    data = Inputs(spark, data_dir)
    group_cols = ["collection", "month"]
    tokens = tokenize(data.corpus, "split", data.stopwords)
    sketch_df = _store_sketches(
        sketches.build_vocabulary_sketches(
            tokens, document_count(data.catalogue, group_cols), group_cols
        )
    )
    scopes = {
        "collection": F.col("collection"),
        "month": F.date_format("month", "yyyy-MM"),
        "all": F.lit("all"),
    }
    return sketches.estimate_vocabularies(sketch_df, scopes)


def collection_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct words shared by each pair of collections, from one stored sketch per collection."""
    data = Inputs(spark, data_dir)
    sketch_df = _store_sketches(
        sketches.build_overlap_sketches(
            tokenize(data.corpus, "strip", data.stopwords), data.catalogue
        )
    )
    return sketches.estimate_overlaps(sketch_df)


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that make up at least 0.1% of each input, without computing a full word count."""
    data = Inputs(spark, data_dir)
    return sketches.find_frequent_terms(
        tokenize(data.lines, "strip", data.stopwords), ["folder"], FREQUENT_SHARE
    )


def document_frequency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the document frequency of each word in the search requests, from a stored sketch of the corpus."""
    data = Inputs(spark, data_dir)
    sketch_df = _store_sketches(
        sketches.build_frequency_sketch(data.postings(), data.catalogue.count())
    )
    query_words = data.table("search_requests").select(
        F.explode(split_query_words("query_text")).alias("word")
    )
    return sketches.estimate_frequencies(sketch_df, query_words.distinct())


def score_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate score quantiles for each saved query, to help choose score thresholds."""
    data = Inputs(spark, data_dir)
    return format_report(
        sketches.score_quantiles(
            score_by_query(data.weighted(), data.saved_queries), SCORE_QUANTILES
        ),
        "*",
    )


def _store_sketches(sketch_df: DataFrame) -> DataFrame:
    return store(sketch_df, new_scratch_path(sketch_df.sparkSession, "sketches"))
