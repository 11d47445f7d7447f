"""Search job: rank documents against a set of query terms by normalized TF-IDF."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.scores import ranking_order
from termloom.operators.ranking import rank_documents, top_documents
from termloom.operators.scoring import relevance, score_documents
from termloom.operators.tokens import (
    document_postings,
    term_frequency,
    tokenize,
    union_postings,
)
from termloom.operators.weights import validate_and_count_documents, normalize, tfidf
from termloom.operators.word_lists import WordList
from termloom.plans.arguments import load_word_list, validate_arguments
from termloom.plans.stages import Stage, run_stages
from termloom.sources.filesystem import PathLike
from termloom.sources.folders import read_folder
from termloom.sources.index_files import load_index, save_index
from termloom.sources.pinning import record_or_validate_settings
from termloom.sources.ranked_files import Ranked, write_ranked_tsv, write_ranked_tuples
from termloom.sources.rankings import Ranking, sort_into_partitions
from termloom.sources.scratch import materialize


@dataclass(frozen=True)
class Dialect:
    """The tokenizer profile, word-list format and output format of a search job."""

    profile: str
    spaced_word_lists: bool
    write: Callable[[Ranked, PathLike, str, str, bool], None]

    def word_list(self, spark: SparkSession, source: WordList | PathLike) -> WordList:
        """Load a stopword list or a query in this dialect's format."""
        return load_word_list(spark, source, self.spaced_word_lists)


UNICODE = Dialect("split", spaced_word_lists=False, write=write_ranked_tsv)
ASCII = Dialect("split_ascii", spaced_word_lists=True, write=write_ranked_tuples)


@dataclass(frozen=True)
class Corpus:
    """The ``doc_ids`` of all documents, and their texts as ``(doc_id, text)`` rows.

    A document is either one row in ``whole`` or any number of rows in ``lines``, which supports
    documents too large for a single row or task. A document that appears in neither is empty.
    """

    doc_ids: DataFrame
    whole: DataFrame | None = None
    lines: DataFrame | None = None

    @classmethod
    def of_documents(cls, docs: DataFrame) -> Corpus:
        """Create a corpus with one document per row."""
        return cls(docs.select("doc_id"), whole=docs)

    @classmethod
    def of_lines(cls, lines: DataFrame) -> Corpus:
        """Create a corpus from a DataFrame of lines, with one document per distinct ``doc_id``."""
        return cls(lines.select("doc_id").distinct(), lines=lines)

    @classmethod
    def of(cls, spark: SparkSession, source: Corpus | DataFrame | PathLike) -> Corpus:
        """Create a corpus from a DataFrame of whole documents or a directory with one document per file."""
        return (
            cls(*read_folder(spark, source))
            if isinstance(source, PathLike)
            else _as_corpus(source)
        )

    @property
    def tables(self) -> list[DataFrame]:
        """The DataFrames backing this corpus."""
        return [
            table
            for table in (self.doc_ids, self.whole, self.lines)
            if table is not None
        ]

    def count(self) -> int:
        """Return the number of documents, raising on null or duplicate IDs."""
        return validate_and_count_documents(self.doc_ids)

    def size(self) -> DataFrame:
        """Return ``count`` as a single-row ``(n_docs)`` DataFrame, to be stored alongside the postings."""
        n_docs = F.lit(self.count()).cast("long").alias("n_docs")
        return self.doc_ids.sparkSession.range(1, numPartitions=1).select(n_docs)

    def postings(self, profile: str, stopwords: WordList | None) -> DataFrame:
        """Tokenize the corpus into ``(doc_id, term, tf)`` postings."""
        postings_dfs = []
        if self.whole is not None:
            postings_dfs.append(
                document_postings(
                    self.whole.select("doc_id", "text"), profile, stopwords
                )
            )
        if self.lines is not None:
            postings_dfs.append(
                term_frequency(
                    tokenize(self.lines.select("doc_id", "text"), profile, stopwords)
                )
            )
        return union_postings(*postings_dfs)

    def weigh(
        self, profile: str, stopwords: WordList | None, read_once: bool = False
    ) -> DataFrame:
        """Compute ``(doc_id, term, tf, df, tfidf)``, tokenizing only once. See ``tfidf`` for ``read_once``."""
        n_docs = self.count()
        return tfidf(
            materialize(self.postings(profile, stopwords), "postings"),
            n_docs,
            read_once,
        )

    def scores(
        self, query: WordList, profile: str, stopwords: WordList | None
    ) -> DataFrame:
        """Return ``(doc_id, score)`` for the documents that match a query."""
        return score_documents(self.weigh(profile, stopwords, read_once=True), query)


def build_index(
    docs: Corpus | DataFrame, stopwords: WordList | None = None, profile: str = "split"
) -> DataFrame:
    """Build the normalized ``(doc_id, term, tf, df, weight)`` index, ready for ``save_index``."""
    return normalize(_as_corpus(docs).weigh(profile, stopwords))


def search(
    docs: Corpus | DataFrame,
    query: WordList,
    stopwords: WordList | None = None,
    profile: str = "split",
    n: int | None = None,
) -> DataFrame:
    """Return ``(rank, doc_id, score)`` for the top ``n`` matches of a query, or all matches if ``n`` is None."""
    scores = _as_corpus(docs).scores(query, profile, stopwords)
    return rank_documents(scores) if n is None else top_documents(scores, n)


def run_search(
    spark: SparkSession,
    corpus: Corpus | DataFrame | PathLike,
    stopwords: WordList | PathLike,
    query: WordList | PathLike,
    output: PathLike,
    *,
    dialect: Dialect = UNICODE,
    n: int | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Rank a corpus against a query, write the ranking to ``output``, and return it."""
    validate_arguments(spark, output, corpus=corpus, stopwords=stopwords, query=query)
    stopwords = dialect.word_list(spark, stopwords)
    query = dialect.word_list(spark, query)
    ranking = Ranking.of(
        Corpus.of(spark, corpus).scores(query, dialect.profile, stopwords),
        ranking_order(),
        n,
    )
    dialect.write(ranking, output, "score", "doc_id", single_file)
    return ranking.rows


def run_search_in_stages(
    spark: SparkSession,
    corpus: Corpus | DataFrame | PathLike,
    stopwords: WordList | PathLike,
    query: WordList | PathLike,
    output: PathLike,
    work_dir: PathLike,
    *,
    dialect: Dialect = UNICODE,
    n: int | None = None,
    stop_after: str | None = None,
    single_file: bool = True,
    input_id: str | None = None,
) -> dict[str, Stage]:
    """Run a resumable version of ``run_search``, intended for long-running jobs.

    The stages ``corpus_size``, ``tf``, ``tfidf``, ``weight``, ``score`` and ``sorted`` are checkpointed in
    ``work_dir`` and returned. Once ``tf`` is complete, later runs do not read the corpus, and they fail
    if given a different one. A corpus that is not file-backed needs an ``input_id`` to resume.
    """
    validate_arguments(
        spark,
        output,
        corpus=corpus,
        stopwords=stopwords,
        query=query,
        work_dir=work_dir,
    )
    stopwords, query = dialect.word_list(spark, stopwords), dialect.word_list(
        spark, query
    )
    record_or_validate_settings(
        spark, work_dir, stopwords=stopwords, query=query, profile=dialect.profile, n=n
    )
    get_corpus = cache(lambda: Corpus.of(spark, corpus))
    builders = {
        "corpus_size": lambda _: get_corpus().size(),
        "tf": lambda _: get_corpus().postings(dialect.profile, stopwords),
        "tfidf": lambda upstream: tfidf(
            upstream["tf"], upstream["corpus_size"], read_once=True
        ).select("doc_id", "term", "tfidf"),
        "weight": lambda upstream: normalize(upstream["tfidf"]),
        "score": lambda upstream: relevance(upstream["weight"], query),
        "sorted": lambda upstream: sort_into_partitions(
            upstream["score"], ranking_order(), n
        ),
    }
    source = corpus if isinstance(corpus, PathLike) else _as_corpus(corpus).tables
    stages = run_stages(
        spark,
        work_dir,
        builders,
        stop_after,
        {"corpus_size": source, "tf": source},
        input_id,
    )
    if "sorted" not in stages:
        return stages
    ranking = Ranking(stages["sorted"].rows, n)
    if stop_after is None:
        dialect.write(ranking, output, "score", "doc_id", single_file)
    return stages | {"sorted": replace(stages["sorted"], rows=ranking.rows)}


def run_indexing(
    spark: SparkSession,
    corpus: Corpus | DataFrame | PathLike,
    stopwords: WordList | PathLike,
    output: PathLike,
    *,
    dialect: Dialect = UNICODE,
) -> None:
    """Build a corpus's index and save it to ``output``. This is the query-independent phase of a search."""
    validate_arguments(spark, output, corpus=corpus, stopwords=stopwords)
    stopwords = dialect.word_list(spark, stopwords)
    save_index(
        build_index(Corpus.of(spark, corpus), stopwords, dialect.profile), output
    )


def run_lookup(
    spark: SparkSession,
    index: PathLike,
    query: WordList | PathLike,
    output: PathLike,
    *,
    dialect: Dialect = UNICODE,
    n: int | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Run the query phase of ``run_search`` against a saved index, reading only the query's posting lists."""
    validate_arguments(spark, output, index=index, query=query)
    ranking = Ranking.of(
        relevance(load_index(spark, index), dialect.word_list(spark, query)),
        ranking_order(),
        n,
    )
    dialect.write(ranking, output, "score", "doc_id", single_file)
    return ranking.rows


def _as_corpus(docs: Corpus | DataFrame) -> Corpus:
    return docs if isinstance(docs, Corpus) else Corpus.of_documents(docs)
