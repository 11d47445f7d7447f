"""Exact profiling reports on a corpus, its input folder and its word lists, for validation before indexing.

``packed`` is a materialized table from ``pack_postings``, with one row per document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.text import (
    WHITESPACE,
    decode_utf8,
    get_profile,
    split_non_empty,
)
from termloom.operators.joins import skew_join
from termloom.operators.tokens import tokenize, unpack_postings
from termloom.operators.weights import document_frequency
from termloom.operators.word_lists import (
    WordList,
    inline_if_small,
    flag_listed_terms,
    match_terms,
    split_entries,
)
from termloom.sources.folders import is_hidden
from termloom.sources.scratch import materialize, materialize_with_metrics


def group_statistics(packed: DataFrame, group_col: str) -> DataFrame:
    """Return ``(group_col, n_docs, n_termless, n_tokens, n_postings, n_terms, max_tokens)`` for each group."""
    vocab_sizes = (
        _distinct_terms_per_group(packed, group_col)
        .groupBy(group_col)
        .agg(F.count("*").alias("n_terms"))
    )
    report = (
        _group_sizes(packed, group_col)
        .join(vocab_sizes, group_col, "left")
        .fillna(0, ["n_terms"])
    )
    return report.select(
        group_col,
        "n_docs",
        "n_termless",
        "n_tokens",
        "n_postings",
        "n_terms",
        "max_tokens",
    )


def monthly_vocabulary(packed: DataFrame) -> DataFrame:
    """Return ``(month, n_docs, n_tokens, n_terms, new_terms, vocabulary)`` for documents with a ``month``."""
    first_month = F.min("month").over(Window.partitionBy("term"))
    terms = _distinct_terms_per_group(packed, "month").withColumn(
        "is_new", F.col("month") == first_month
    )
    counts = terms.groupBy("month").agg(
        F.count("*").alias("n_terms"), F.count_if("is_new").alias("new_terms")
    )
    report = (
        _group_sizes(packed, "month")
        .join(counts, "month", "left")
        .fillna(0, ["n_terms", "new_terms"])
    )
    # In both windows, a partition has at most one row per calendar month.
    running_total = F.sum("new_terms").over(Window.orderBy("month"))
    return report.select(
        "month",
        "n_docs",
        "n_tokens",
        "n_terms",
        "new_terms",
        running_total.alias("vocabulary"),
    )


def monthly_term_use(postings: DataFrame, month_sizes: DataFrame) -> DataFrame:
    """Return ``(term, month, df, occurrences, doc_share)`` for every term and every month that has documents.

    ``postings`` must include each document's ``month``, and ``month_sizes`` has ``(month, n_docs)``.
    The number of months is bounded, so each term's history fits in a single row.
    """
    usage = F.struct(F.count("*").alias("df"), F.sum("tf").alias("occurrences")).alias(
        "use"
    )
    history = F.map_from_entries(F.collect_list(F.struct("month", "use"))).alias(
        "history"
    )
    histories = (
        postings.groupBy("term", "month").agg(usage).groupBy("term").agg(history)
    )
    calendar = month_sizes.agg(F.collect_list(F.struct("month", "n_docs"))).scalar()
    months = histories.withColumn("calendar", calendar).select(
        "term", "history", F.inline("calendar")
    )
    month_usage = F.try_element_at("history", "month")
    df = F.coalesce(month_usage["df"], F.lit(0))
    occurrences = F.coalesce(month_usage["occurrences"], F.lit(0))
    share = df / F.col("n_docs")
    return months.select(
        "term",
        "month",
        df.alias("df"),
        occurrences.alias("occurrences"),
        share.alias("doc_share"),
    )


def high_df_terms(
    postings: DataFrame, n_docs: int, min_df_divisor: int, stopwords: WordList
) -> DataFrame:
    """Return ``(term, df, occurrences, posting_share, listed)`` for terms with ``df >= n_docs / min_df_divisor``."""
    vocabulary = postings.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("occurrences")
    )
    vocabulary, metrics = materialize_with_metrics(
        vocabulary, "vocabulary", n_postings=F.sum("df")
    )
    frequent_terms = vocabulary.filter(F.col("df") * min_df_divisor >= n_docs)
    return flag_listed_terms(
        frequent_terms.withColumn("posting_share", F.col("df") / metrics["n_postings"]),
        stopwords,
    )


def audit_stop_list(texts: DataFrame, entries: DataFrame) -> DataFrame:
    """Return ``(term, removed_strip, removed_split, leaked_split)`` for each distinct stop list entry.

    The columns count the occurrences removed by the ``strip`` and ``split`` profiles, and those
    that ``split`` misses because they are adjacent to punctuation.
    """
    stopwords = inline_if_small(entries)
    # Both profiles split on whitespace first, so scan the texts once and tokenize only the distinct chunks.
    chunks = texts.select(F.explode(split_non_empty("text", WHITESPACE)).alias("text"))
    chunks = materialize(
        chunks.groupBy("text").agg(F.count("*").alias("uses")), "chunks"
    )
    tokens_by_metric = {
        "removed_strip": tokenize(chunks, "strip"),
        "removed_split": tokenize(chunks, "whitespace"),
        "leaked_split": tokenize(chunks, "split", stopwords),
    }
    counts = entries.select("term")
    for name, tokens in tokens_by_metric.items():
        matches = match_terms(tokens, stopwords).withColumnRenamed("uses", name)
        counts = counts.unionByName(matches, allowMissingColumns=True)
    return counts.groupBy("term").agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in tokens_by_metric)
    )


def audit_queries(entries: DataFrame, postings: DataFrame) -> DataFrame:
    """Return ``(query_id, reader, term, df)`` for ``(query_id, term)`` entries as parsed by each word list reader."""
    line_terms = entries.filter("term <> ''").withColumn("reader", F.lit("lines"))
    token_terms = split_entries(entries.sparkSession, entries).withColumn(
        "reader", F.lit("tokens")
    )
    words = line_terms.unionByName(token_terms)
    frequencies = document_frequency(match_terms(postings, words))
    joined = skew_join(words.distinct(), frequencies, "term", "left")
    return joined.select(
        "query_id", "reader", "term", F.coalesce("df", F.lit(0)).alias("df")
    )


def check_files(
    files: DataFrame, profile: str, stopwords: WordList | None = None
) -> DataFrame:
    """Return ``(path, status, is_document, n_bytes)`` for the ``(path, content)`` rows of an upload folder.

    Nested and hidden files are not documents. Files that are empty, are invalid UTF-8 or have no
    terms are still documents, so they count toward the corpus size.
    """
    path = F.col("path")
    n_bytes = F.octet_length("content").cast("long")
    error = (
        F.when(path.contains("/"), "nested")
        .when(is_hidden(path), "hidden")
        .when(n_bytes == 0, "empty")
        .when(~F.is_valid_utf8(F.col("content").cast("string")), "bad_encoding")
    )
    checked = files.select(
        "path",
        error.alias("fault"),
        n_bytes.alias("n_bytes"),
        decode_utf8("content").alias("text"),
    )
    stopwords = inline_if_small(stopwords)
    if isinstance(stopwords, DataFrame):
        paths_with_terms = (
            tokenize(checked.select("path", "text"), profile, stopwords)
            .select("path")
            .distinct()
        )
        checked = checked.join(
            paths_with_terms.withColumn("has_terms", F.lit(True)), "path", "left"
        )
    else:
        checked = checked.withColumn(
            "has_terms", F.size(get_profile(profile).terms("text", stopwords)) > 0
        )
    status = F.coalesce("fault", F.when(F.col("has_terms"), "ok"), F.lit("no_terms"))
    is_document = ~path.contains("/") & ~is_hidden(path)
    return checked.select(
        "path", status.alias("status"), is_document.alias("is_document"), "n_bytes"
    )


def _distinct_terms_per_group(packed: DataFrame, group_col: str) -> DataFrame:
    return unpack_postings(packed).select(group_col, "term").distinct()


def _group_sizes(packed: DataFrame, group_col: str) -> DataFrame:
    term_counts = F.col("postings.tf")
    n_postings = F.coalesce(F.array_size(term_counts), F.lit(0))
    n_tokens = F.coalesce(
        F.aggregate(term_counts, F.lit(0).cast("long"), lambda acc, tf: acc + tf),
        F.lit(0),
    )
    return (
        packed.select(
            group_col, n_postings.alias("n_postings"), n_tokens.alias("n_tokens")
        )
        .groupBy(group_col)
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(F.col("n_postings") == 0).alias("n_termless"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_postings").alias("n_postings"),
            F.max("n_tokens").alias("max_tokens"),
        )
    )
