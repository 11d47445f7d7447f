"""Queries that build, store and update the TF-IDF index."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import weights
from termloom.operators.inverted_lists import serving_lists, top_terms
from termloom.plans.combining import save_counts, compute_combined_tfidf
from termloom.plans.maintenance import CorpusStore, IndexStore, PostingsStore
from termloom.plans.search import Corpus
from termloom.queries import sql_parts as sql
from termloom.queries.inputs import Inputs, resolve_output_path, format_report
from termloom.sources.filesystem import PathLike
from termloom.sources.index_files import load_index, save_index
from termloom.sources.scratch import new_scratch_path, store

KEYWORDS_PER_FILE = 10
FILES_PER_TERM = 20
# A new index version is written at each of these cutoffs, plus a final one at the end of the change feed.
WEEK_ENDS = tuple(datetime(2025, 1, day, tzinfo=timezone.utc) for day in (8, 15, 22))
RETAINED_VERSIONS = 3

DOCUMENT_COUNT_SQL = "SELECT count(*) AS n_docs FROM corpus_files"


def document_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count used for TF-IDF, which includes documents with no terms."""
    return weights.document_count(Inputs(spark, data_dir).catalogue)


DOCUMENT_FREQUENCY_SQL = f"""
SELECT *, ln(n_docs / df) AS idf FROM (SELECT *, ({DOCUMENT_COUNT_SQL}) AS n_docs FROM {sql.VOCABULARY})"""


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document frequency and inverse document frequency of each term."""
    data = Inputs(spark, data_dir)
    return weights.with_idf(
        weights.document_frequency(data.postings()), data.catalogue.count()
    )


TFIDF_SQL = f"SELECT file_name, term, tf, df, tfidf FROM {sql.INDEX}"


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of every term in every document, before L2 normalization."""
    return format_report(
        Inputs(spark, data_dir).weighted(), "file_name", "term", "tf", "df", "tfidf"
    )


DOCUMENT_NORM_SQL = f"SELECT file_name, count(*) AS n_terms, max(norm) AS norm FROM {sql.INDEX} GROUP BY file_name"


def document_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2 norm of each document's TF-IDF vector."""
    return format_report(
        weights.document_norm(Inputs(spark, data_dir).weighted()),
        "file_name",
        "n_terms",
        "norm",
    )


INDEX_SQL = f"SELECT file_name, term, weight FROM {sql.INDEX}"


def normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the L2-normalized term weights of every document, for use without a stored index."""
    return format_report(Inputs(spark, data_dir).index(), "file_name", "term", "weight")


def index_roundtrip(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Build the index, save it, and read it back from storage."""
    path = resolve_output_path(spark, output, "index")
    save_index(Inputs(spark, data_dir).index().select("doc_id", "term", "weight"), path)
    return format_report(load_index(spark, path), "file_name", "term", "weight")


_BOTH_SOURCES = """(
    SELECT 'corpus' AS source, file_name, text FROM corpus_files
    UNION ALL SELECT 'lines', file_name, line FROM text_lines)"""

COMBINED_WEIGHTS_SQL = (
    "SELECT source, file_name, term, tf, df, tfidf FROM "
    + sql.weights(
        sql.split_tokens(_BOTH_SOURCES),
        n_docs=f"SELECT count(DISTINCT (source, file_name)) FROM {_BOTH_SOURCES}",
        doc="source, file_name",
    )
)


def union_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store term counts for the corpus and the long texts separately, then compute TF-IDF over their union."""
    data = Inputs(spark, data_dir)
    sources = {
        "corpus": Corpus.of_documents(data.corpus),
        "lines": Corpus.of_lines(data.lines),
    }
    paths = {name: new_scratch_path(spark, f"{name}-counts") for name in sources}
    for name, corpus in sources.items():
        save_counts(corpus, paths[name], data.stopwords)
    return format_report(
        compute_combined_tfidf(spark, paths),
        "source",
        "file_name",
        "term",
        "tf",
        "df",
        "tfidf",
    )


KEYWORDS_SQL = f"""
SELECT file_name, rank, term, weight FROM {sql.with_rank(sql.INDEX, "round(weight, 6) DESC, term", by="file_name")}
WHERE rank <= {KEYWORDS_PER_FILE}"""


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-weighted terms of each document."""
    index = Inputs(spark, data_dir).index()
    return format_report(
        top_terms(index, KEYWORDS_PER_FILE), "file_name", "rank", "term", "weight"
    )


SERVING_LISTS_SQL = f"""
SELECT term, count(*) AS df, max(weight) AS max_weight,
       list(file_name ORDER BY round(weight, 6) DESC, file_name)[:{FILES_PER_TERM}] AS file_names
FROM {sql.INDEX} GROUP BY term"""


def term_top_files(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Export the highest-weighted documents for each term, so that a single-term search becomes a key lookup."""
    output = resolve_output_path(spark, output, "serving-lists")
    posting_lists = serving_lists(
        Inputs(spark, data_dir).stored_index(), FILES_PER_TERM
    )
    return store(posting_lists.withColumnRenamed("doc_ids", "file_names"), output)


MERGED_CORPUS_SQL = (
    f"SELECT file_name, collection, modified_at, text FROM {sql.CHANGED_CORPUS}"
)


def corpus_merge(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Store the corpus and merge the change feed into it."""
    data = Inputs(spark, data_dir)
    corpus_store = CorpusStore(spark, resolve_output_path(spark, output, "corpus"))
    corpus_store.create(data.table("corpus_files"))
    corpus_store.merge(data.table("file_changes"))
    return format_report(
        corpus_store.read(), "file_name", "collection", "modified_at", "text"
    )


UPDATED_INDEX_SQL = (
    f"SELECT file_name, term, tf, weight FROM {sql.build_index(sql.CHANGED_CORPUS)}"
)


def index_upsert(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Store an index of the corpus, then update it incrementally using only the change feed."""
    data = Inputs(spark, data_dir)
    index_store = IndexStore(
        spark, resolve_output_path(spark, output, "index"), data.stopwords
    )
    index_store.create(data.corpus)
    index_store.update(data.table("file_changes"))
    return format_report(index_store.read(), "file_name", "term", "tf", "weight")


def _version_norms_sql(version: int) -> str:
    is_last = version > len(WEEK_ENDS)
    corpus = sql.corpus_after_changes(
        "true"
        if is_last
        else f"epoch(logged_at) < {WEEK_ENDS[version - 1].timestamp()}"
    )
    return f"""
SELECT {version} AS version, file_name, count(term) AS n_terms, coalesce(max(norm), 0) AS norm
FROM {corpus} LEFT JOIN {sql.build_index(corpus)} USING (file_name) GROUP BY file_name"""


RETAINED_NORMS_SQL = " UNION ALL ".join(
    map(_version_norms_sql, range(len(WEEK_ENDS) + 2)[-RETAINED_VERSIONS:])
)


def index_retention(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Store weekly versions of the term counts, expire old ones, and return document norms per retained version."""
    data = Inputs(spark, data_dir)
    postings_store = PostingsStore(
        spark, resolve_output_path(spark, output, "counts"), data.stopwords
    )
    postings_store.create(data.corpus)
    week_col = sum(
        (F.col("logged_at") >= week_end).cast("int") for week_end in WEEK_ENDS
    )
    for week_index in range(len(WEEK_ENDS) + 1):
        postings_store.merge(data.table("file_changes").filter(week_col == week_index))
    postings_store.expire(RETAINED_VERSIONS, rewrite=True)
    retained_norms = (
        postings_store.norms(version).withColumn("version", F.lit(version))
        for version in postings_store.kept_versions()
    )
    return format_report(
        reduce(DataFrame.union, retained_norms),
        "version",
        "file_name",
        "n_terms",
        "norm",
    )
