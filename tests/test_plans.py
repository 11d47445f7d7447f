"""Check that the physical plans retain the properties needed to scale to large datasets."""

import pytest
from pyspark.sql import functions as F

from termloom import (
    build_index,
    common_words,
    document_postings,
    load_index,
    relevance,
    save_index,
    search,
    tfidf,
    tokenize,
    top_documents,
    word_count,
)
from termloom.operators.joins import MAX_PUSHDOWN_KEYS, estimate_size, prune_scan
from termloom.operators.scoring import score_by_query, score_documents
from termloom.plans.search import Corpus
from termloom.sources import scratch
from termloom.sources.scratch import materialize
from termloom.sources.tables import read_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan):
    return plan.count("Exchange") - plan.count("BroadcastExchange")


@pytest.fixture
def docs(spark, sample_dir):
    return read_table(spark, sample_dir, "corpus_files").withColumnRenamed(
        "file_name", "doc_id"
    )


@pytest.fixture
def varied_docs(spark):
    return spark.range(500).select(
        F.col("id").alias("doc_id"),
        F.format_string("common rare%d", "id").alias("text"),
    )


def test_postings_tokenize_once_without_shuffle(docs):
    plan = get_executed_plan(
        document_postings(docs, "split", ["the"]).select("doc_id", "term", "tf")
    )
    assert count_shuffles(plan) == 0 and plan.count("lower(") == 1
    assert "ReadSchema: struct<file_name:string,text:string>" in plan


def test_small_file_postings_require_no_shuffle(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("one\ntwo")
    assert (
        count_shuffles(
            get_executed_plan(Corpus.of(spark, tmp_path).postings("split", ["the"]))
        )
        == 0
    )


def test_word_count_partially_aggregates_before_single_shuffle(docs):
    plan = get_executed_plan(word_count(tokenize(docs, "strip", ["the"])))
    assert (
        count_shuffles(plan) == 1
        and "partial_count" in plan
        and "ReadSchema: struct<text:string>" in plan
    )


@pytest.mark.parametrize("profile", ["strip", "split", "split_ascii"])
def test_tokenize_runs_in_single_codegen_stage(docs, profile):
    *operators, scan = (
        get_executed_plan(tokenize(docs, profile, ["the"])).strip().splitlines()
    )
    assert "FileScan" in scan and all("*(1) " in operator for operator in operators)


def test_common_words_requires_no_join(docs):
    plan = get_executed_plan(common_words(docs, docs, ["the"]))
    assert "Join" not in plan and count_shuffles(plan) == 2


def test_search_shuffles_partial_scores_instead_of_postings(docs):
    plan = get_executed_plan(
        score_documents(
            tfidf(materialize(document_postings(docs, "split"), "postings"), 200),
            ["seaa"],
        )
    )
    assert count_shuffles(plan) == 1 and "partial_sum" in plan and "Window" not in plan


def test_large_vocabulary_is_split_into_broadcast_and_sort_merge_joins(
    varied_docs, little_memory
):
    plan = get_executed_plan(
        tfidf(
            materialize(document_postings(varied_docs, "split"), "postings"),
            500,
            read_once=True,
        )
    )
    assert (
        "Union" in plan
        and "SortMergeJoin [term" in plan
        and "BroadcastHashJoin [term" in plan
    )


def test_batch_scoring_uses_single_vocabulary_join(spark, varied_docs, little_memory):
    weighted = Corpus.of_documents(varied_docs).weigh("split", None, read_once=True)
    plan = get_executed_plan(
        score_by_query(weighted, spark.sql("SELECT 1 AS query_id, 'rare7' AS term"))
    )
    assert plan.count("SortMergeJoin") == 1


def test_build_index_uses_single_vocabulary_join(
    varied_docs, little_memory, monkeypatch
):
    plans, original_store = [], scratch.store
    monkeypatch.setattr(
        scratch,
        "store",
        lambda df, path: plans.append(get_executed_plan(df))
        or original_store(df, path),
    )
    plans.append(get_executed_plan(build_index(varied_docs)))
    assert "".join(plans).count("SortMergeJoin [term") == 1


def test_top_k_limit_is_applied_per_partition(spark, docs):
    assert "TakeOrderedAndProject" in get_executed_plan(search(docs, ["seaa"], n=10))
    scores_df = spark.range(100).selectExpr(
        "id % 3 AS query_id", "id AS doc_id", "id / 7 AS score"
    )
    assert "Partial" in get_executed_plan(top_documents(scores_df, 10, ["query_id"]))


def test_full_ranking_avoids_single_partition(docs):
    plan = get_executed_plan(search(docs, ["seaa"]))
    assert "SinglePartition" not in plan and "Window" not in plan


def test_query_terms_are_pushed_down_to_index_scan(spark, docs, tmp_path):
    save_index(build_index(docs), tmp_path / "index")
    index = load_index(spark, tmp_path / "index")
    assert "PushedFilters: [In(term, [lawa,seaa])]" in get_executed_plan(
        relevance(index, ["seaa", "lawa"])
    )

    queries = estimate_size(
        spark.createDataFrame([(1, "seaa"), (2, "seaa")], "query_id int, term string")
    )
    assert "EqualTo(term,seaa)" in get_executed_plan(prune_scan(index, queries, "term"))
    many_queries = estimate_size(
        spark.range(MAX_PUSHDOWN_KEYS + 1).selectExpr("string(id) AS term")
    )
    assert prune_scan(index, many_queries, "term") is index
