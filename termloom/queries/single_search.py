"""Score and rank documents against a single search query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.scores import ranking_order
from termloom.operators import ranking, scoring, word_lists
from termloom.operators.weights import document_count, tfidf
from termloom.plans import search as jobs
from termloom.plans.stages import build_stage_report
from termloom.queries import sql_parts as sql
from termloom.queries.inputs import Inputs, resolve_output_path, format_report
from termloom.sources import ranked_files
from termloom.sources.filesystem import PathLike
from termloom.sources.rankings import Ranking
from termloom.sources.scratch import materialize, new_scratch_path

# Default query terms and stopwords for searching the documents table.
DEFAULT_QUERY = ("reon", "annd", "enen", "heat")
DEFAULT_STOPWORDS = (
    *"the and of to in a is that it as be was for with this on an are by from at".split(),
    *"de la des que und von den mit est".split(),
)
DEFAULT_N = 10

RANKING_SQL = f"SELECT * FROM {sql.with_rank(sql.scores(sql.INDEX))}"


def search(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Rank the corpus against the main query, write a tab-separated file, and return the ranking."""
    data = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output, "ranking")
    return _format_ranking(
        jobs.run_search(spark, data.corpus, data.stopwords, data.query, output)
    )


_ASCII_SCORES = sql.scores(
    sql.weights(sql.ascii_tokens("corpus_files"), "SELECT count(*) FROM corpus_files"),
    sql.split_on_spaces(sql.QUERY_ENTRIES),
)
ASCII_RANKING_SQL = f"SELECT * FROM {sql.with_rank(_ASCII_SCORES)}"


def search_ascii(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Run ``search`` with ASCII tokenization, space-separated word lists and ``(score,file)`` output lines."""
    data = Inputs(spark, data_dir)
    stopwords_df = data.table("stop_words")
    output = resolve_output_path(spark, output, "ranking")
    return _format_ranking(
        jobs.run_search(
            spark, data.corpus, stopwords_df, data.query, output, dialect=jobs.ASCII
        )
    )


def search_folder(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Search the upload folder using a stopword file and a query file, and write the ranking to a file."""
    data = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output, "ranking")
    stopwords_path = new_scratch_path(spark, "stop-words")
    query_path = new_scratch_path(spark, "query")
    ranked_files.write_lines(
        data.table("stop_words"), stopwords_path, F.col("term"), ["line_no"]
    )
    ranked_files.write_lines(data.query, query_path, F.col("term"), ["line_no"])
    return _format_ranking(
        jobs.run_search(spark, data.inbox_folder(), stopwords_path, query_path, output)
    )


def _unnest_words_sql(words: tuple[str, ...]) -> str:
    return f"SELECT unnest({list(words)})"


_DOCUMENT_WEIGHTS = sql.weights(
    sql.split_tokens("documents", _unnest_words_sql(DEFAULT_STOPWORDS)),
    "SELECT count(*) FROM documents",
    doc="doc_id",
)
_DOCUMENT_SCORES = sql.scores(
    _DOCUMENT_WEIGHTS, _unnest_words_sql(DEFAULT_QUERY), doc="doc_id"
)
ALL_DOCUMENTS_SQL = (
    f"SELECT * FROM {sql.with_rank(_DOCUMENT_SCORES, 'round(score, 6) DESC, doc_id')}"
)


def rank_documents(
    spark: SparkSession,
    data_dir: str,
    query: word_lists.WordList = DEFAULT_QUERY,
    stopwords: word_lists.WordList = DEFAULT_STOPWORDS,
) -> DataFrame:
    """Rank all rows of the ``documents`` table that match ``query``."""
    return jobs.search(
        Inputs(spark, data_dir).table("documents", spread=True), query, stopwords
    )


TOP_DOCUMENTS_SQL = f"{ALL_DOCUMENTS_SQL} WHERE rank <= {DEFAULT_N}"


def top_documents(
    spark: SparkSession,
    data_dir: str,
    query: word_lists.WordList = DEFAULT_QUERY,
    stopwords: word_lists.WordList = DEFAULT_STOPWORDS,
    n: int = DEFAULT_N,
) -> DataFrame:
    """Return the top ``n`` matches for ``query`` in the ``documents`` table."""
    return jobs.search(
        Inputs(spark, data_dir).table("documents", spread=True), query, stopwords, n=n
    )


SEARCH_STAGES_SQL = f"""
WITH index AS {sql.INDEX}, scores AS {sql.scores("index")}
SELECT 'tf' AS stage, 1 AS finished_in_run, count(*) AS n_rows, coalesce(sum(tf), 0)::DOUBLE AS value_sum FROM index
UNION ALL SELECT 'tfidf', 1, count(*), coalesce(sum(tfidf), 0) FROM index
UNION ALL SELECT 'weight', 2, count(*), coalesce(sum(weight), 0) FROM index
UNION ALL SELECT 'score', 2, count(*), coalesce(sum(score), 0) FROM scores
UNION ALL SELECT 'sorted', 2, count(*), coalesce(sum(score), 0) FROM scores"""


def search_restart(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Stop the staged search after the TF-IDF stage, resume it, and return per-stage totals.

    The ranking is written as a directory of sorted part files.
    """
    data = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output, "ranking")
    work_dir = new_scratch_path(spark, "stages")
    job_args = (
        spark,
        data.corpus,
        data.stopwords,
        word_lists.inline_if_small(data.query),
        output,
        work_dir,
    )
    jobs.run_search_in_stages(*job_args, stop_after="tfidf")
    value_cols = {
        "tf": "tf",
        "tfidf": "tfidf",
        "weight": "weight",
        "score": "score",
        "sorted": "score",
    }
    return build_stage_report(
        jobs.run_search_in_stages(*job_args, single_file=False), value_cols
    )


_LONG_TEXT_WEIGHTS = sql.weights(
    sql.split_tokens(sql.LINES), "SELECT count(DISTINCT file_name) FROM text_lines"
)
LONG_TEXT_RANKING_SQL = f"SELECT * FROM {sql.with_rank(sql.scores(_LONG_TEXT_WEIGHTS))}"


def search_long_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the long texts against the main query, without concatenating their lines into whole documents."""
    data = Inputs(spark, data_dir)
    return _format_ranking(
        jobs.search(jobs.Corpus.of_lines(data.lines), data.query, data.stopwords)
    )


COLLECTION_RANKINGS_SQL = f"""
WITH counted AS (SELECT collection, file_name, term, count(*) AS tf FROM {sql.TOKENS} GROUP BY ALL),
sizes AS (SELECT collection, count(*) AS n_docs FROM {sql.CORPUS_WITH_METADATA} GROUP BY collection),
weighted AS (
    SELECT *, (1 + ln(tf)) * ln(n_docs / count(*) OVER (PARTITION BY collection, term)) AS tfidf
    FROM counted JOIN sizes USING (collection)),
scores AS {sql.scores(sql.l2_normalize("weighted"), doc="collection, file_name")}
SELECT collection, rank, file_name, score FROM {sql.with_rank("scores", by="collection")}"""


def search_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all collections in a single run, treating each as an independent corpus."""
    data = Inputs(spark, data_dir)
    group_cols = ["collection"]
    weighted = tfidf(
        materialize(data.postings(*group_cols), "postings"),
        document_count(data.catalogue, group_cols),
        read_once=True,
    )
    ranked = ranking.rank_documents(
        scoring.score_documents(weighted, data.query, group_cols), group_cols
    )
    return format_report(ranked, "collection", "rank", "file_name", "score")


EXPLANATION_SQL = f"""
SELECT file_name, term, tf, df, weight, sum(weight) OVER (PARTITION BY file_name) AS score,
       weight / nullif(score, 0) AS share
FROM {sql.INDEX} WHERE term IN ({sql.QUERY_ENTRIES})"""


def search_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each matching term's contribution to its document's score for the main query."""
    data = Inputs(spark, data_dir)
    contributions = scoring.explain_scores(data.weighted(), data.query)
    return format_report(
        contributions, "file_name", "term", "tf", "df", "weight", "score", "share"
    )


MATCHED_POSTINGS_SQL = f"""
SELECT file_name, term, count(*) AS tf FROM {sql.TOKENS} WHERE term IN ({sql.QUERY_ENTRIES}) GROUP BY ALL"""


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document frequency of each term in the main query, without computing TF-IDF weights."""
    data = Inputs(spark, data_dir)
    return format_report(
        word_lists.match_terms(data.postings(), data.query), "file_name", "term", "tf"
    )


SCORES_SQL = f"SELECT * FROM {sql.scores(sql.INDEX)}"


def relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unranked score of every document matching the main query, for joining to other tables."""
    data = Inputs(spark, data_dir)
    return format_report(
        scoring.relevance(data.index(), data.query), "file_name", "score"
    )


def write_ranked_tuples(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Export the main query's ranking as ``(score,file)`` part files and read them back."""
    data = Inputs(spark, data_dir)
    path = resolve_output_path(spark, output, "ranking")
    ranked = Ranking.of(
        scoring.score_documents(data.weighted(), data.query), ranking_order()
    )
    ranked_files.write_ranked_tuples(ranked, path, "score", "doc_id", single_file=False)
    written_df = ranked_files.read_ranked_tuples(spark, path, "score", "file_name")
    return written_df.select("file_name", F.col("score").cast("double"))


TOKENIZER_COMPARISON_SQL = f"""
SELECT file_name, by_split.score AS score_split, by_ascii.score AS score_ascii
FROM {sql.scores(sql.INDEX)} AS by_split FULL JOIN {_ASCII_SCORES} AS by_ascii USING (file_name)"""


def tokenizer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the main query with the Unicode and ASCII dialects, to show which documents switching would affect."""
    data = Inputs(spark, data_dir)

    def score_with_dialect(dialect: jobs.Dialect, score_col: str) -> DataFrame:
        stopwords, query = (
            dialect.word_list(spark, words)
            for words in (data.table("stop_words"), data.query)
        )
        scored = jobs.Corpus.of_documents(data.corpus).scores(
            query, dialect.profile, stopwords
        )
        return scored.withColumnRenamed("score", score_col)

    joined_df = score_with_dialect(jobs.UNICODE, "score_split").join(
        score_with_dialect(jobs.ASCII, "score_ascii"), "doc_id", "full"
    )
    return format_report(joined_df, "file_name", "score_split", "score_ascii")


def _format_ranking(ranked: DataFrame) -> DataFrame:
    return format_report(ranked, "rank", "file_name", "score")
