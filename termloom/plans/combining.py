"""Save term counts per corpus, then compute TF-IDF over the combined corpora without rereading their texts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.tokens import union_postings
from termloom.operators.weights import tfidf
from termloom.operators.word_lists import WordList
from termloom.plans.search import Corpus
from termloom.sources.filesystem import Location, PathLike, escape_glob


def save_counts(
    corpus: Corpus,
    path: PathLike,
    stopwords: WordList | None = None,
    profile: str = "split",
) -> None:
    """Write a corpus's postings and then its document count under ``path``, which must not exist yet."""
    Location(corpus.doc_ids.sparkSession, path).require_absent()
    corpus_size = corpus.size()
    corpus.postings(profile, stopwords).write.parquet(f"{path}/postings")
    corpus_size.write.parquet(f"{path}/size")


def compute_combined_tfidf(
    spark: SparkSession, paths: Mapping[str, PathLike]
) -> DataFrame:
    """Return ``(source, doc_id, term, tf, df, tfidf)`` from the counts saved at ``paths``, keyed by source name.

    The same ``doc_id`` in two sources is treated as two distinct documents.
    """
    sizes = spark.read.schema("n_docs bigint").parquet(
        *(escape_glob(f"{path}/size") for path in paths.values())
    )
    postings = [
        spark.read.parquet(escape_glob(f"{path}/postings")).select(
            F.lit(source).alias("source"), "*"
        )
        for source, path in paths.items()
    ]
    return tfidf(union_postings(*postings), sizes.agg(F.sum("n_docs").alias("n_docs")))
