"""TF-IDF weighting: ``(1 + ln tf) * ln(N / df)``, L2-normalized per document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.scores import (
    inverse_document_frequency,
    sublinear_tf,
    safe_divide,
)
from termloom.operators.joins import (
    SizedFrame,
    join_summary,
    materialize_sized,
    skew_join,
)
from termloom.sources.scratch import materialize


def document_count(docs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``(*by, n_docs)``. Documents are counted before tokenization, so those without terms are included."""
    return docs.groupBy(*by).agg(F.count("*").alias("n_docs"))


def validate_and_count_documents(docs: DataFrame) -> int:
    """Return the document count. Raise ``ValueError`` on null or duplicate ids, which would corrupt every weight."""
    n_docs, n_non_null, n_unique = docs.agg(
        F.count("*"), F.count("doc_id"), F.count_distinct("doc_id")
    ).first()
    if n_unique < n_docs:
        raise ValueError(
            f"the corpus has {n_docs - n_non_null} null and {n_non_null - n_unique} repeated document ids"
        )
    return n_docs


def document_frequency(postings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the documents that contain each term, returning ``(*by, term, df)``."""
    return postings.groupBy(*by, "term").agg(F.count("*").alias("df"))


def with_idf(frequencies: DataFrame, n_docs: int | DataFrame) -> DataFrame:
    """Add ``n_docs`` and ``idf`` to document frequencies. See ``tfidf`` for the accepted forms of ``n_docs``."""
    by = _corpus_keys(n_docs)
    if by:
        frequencies = skew_join(frequencies, n_docs, by)
    else:
        corpus_size = (
            n_docs.first()["n_docs"] if isinstance(n_docs, DataFrame) else n_docs
        )
        frequencies = frequencies.withColumn("n_docs", F.lit(corpus_size).cast("long"))
    return frequencies.withColumn(
        "idf", inverse_document_frequency(F.col("n_docs"), F.col("df"))
    )


def tfidf(
    postings: DataFrame, n_docs: int | DataFrame, read_once: bool = False
) -> DataFrame:
    """Add ``df`` and ``tfidf`` to postings. The input is scanned twice, so it should be materialized.

    ``n_docs`` is the corpus size, as an integer or the result of ``document_count``. With grouped
    counts, each group is treated as a separate corpus.

    If the vocabulary is too large to broadcast, this is the most expensive join in a job. The result
    is then materialized, unless the caller sets ``read_once``.
    """
    by = _corpus_keys(n_docs)
    vocabulary = materialize_sized(
        with_idf(document_frequency(postings, by), n_docs).drop("n_docs"), "vocabulary"
    )
    weighted = compute_posting_weights(postings, vocabulary, by)
    return (
        weighted if read_once or vocabulary.fits else materialize(weighted, "weighted")
    )


def compute_posting_weights(
    postings: DataFrame, vocabulary: SizedFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``df`` and ``tfidf`` from a ``(*by, term, df, idf)`` vocabulary, dropping out-of-vocabulary terms."""
    joined = join_summary(postings, vocabulary, [*by, "term"], "df")
    return joined.select(
        *postings.columns,
        "df",
        (sublinear_tf(F.col("tf")) * F.col("idf")).alias("tfidf"),
    )


def document_norm(weighted: DataFrame) -> DataFrame:
    """Return ``(doc_id, n_terms, norm)`` with the L2 norm of each document's TF-IDF vector."""
    sum_of_squares = F.sum(F.col("tfidf") * F.col("tfidf"))
    return weighted.groupBy("doc_id").agg(
        F.count("*").alias("n_terms"), F.sqrt(sum_of_squares).alias("norm")
    )


def normalize(weighted: DataFrame) -> DataFrame:
    """Replace ``tfidf`` with ``weight``, L2-normalized per document. Zero vectors remain zero.

    The norms are aggregated and joined back. This scans the input twice, but never shuffles all
    rows of a very large document to a single task.
    """
    norms = materialize_sized(document_norm(weighted), "norms")
    return _divide_by_norm(join_summary(weighted, norms, ["doc_id"], "n_terms"))


def normalize_listed_terms(
    flagged: DataFrame, by: Sequence[str] = (), carried: Sequence[str] = ()
) -> DataFrame:
    """Normalize only the ``listed`` rows in a single scan, returning ``(*by, doc_id, term, *carried, weight)``.

    A document's other rows only contribute to its norm, so they are aggregated into one row before the shuffle.
    """
    masked_cols = [
        F.when(F.col("listed"), F.col(name)).alias(name) for name in ("term", *carried)
    ]
    tfidf_col = F.col("tfidf")
    sums = [
        F.sum(tfidf_col).alias("tfidf"),
        F.sum(tfidf_col * tfidf_col).alias("squares"),
    ]
    aggregated = flagged.groupBy(*by, "doc_id", *masked_cols).agg(*sums)
    with_norms = aggregated.withColumn(
        "norm", F.sqrt(F.sum("squares").over(Window.partitionBy("doc_id")))
    )
    return _divide_by_norm(with_norms.filter(F.col("term").isNotNull()).drop("squares"))


def _divide_by_norm(rows: DataFrame) -> DataFrame:
    return rows.withColumn("weight", safe_divide(F.col("tfidf"), F.col("norm"))).drop(
        "tfidf", "n_terms", "norm"
    )


def _corpus_keys(n_docs: int | DataFrame) -> list[str]:
    return (
        [name for name in n_docs.columns if name != "n_docs"]
        if isinstance(n_docs, DataFrame)
        else []
    )
