"""Reports on the corpus, the stopword list, the saved queries and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.functions.text import split_query_words
from termloom.operators import profiling
from termloom.operators.results import compare_rankings, top_with_match_count
from termloom.operators.scoring import score_by_query
from termloom.operators.spelling import suggest_spellings
from termloom.operators.tokens import pack_postings
from termloom.operators.weights import document_count, document_frequency, tfidf
from termloom.operators.word_lists import match_terms
from termloom.plans.search import Corpus
from termloom.queries import sql_parts as sql
from termloom.queries.inputs import Inputs, resolve_output_path, format_report
from termloom.sources.filesystem import PathLike
from termloom.sources.scratch import materialize
from termloom.sources.word_files import write_word_lines

# A term is a stopword candidate if its document frequency is at least n_docs / CANDIDATE_DF_DIVISOR.
CANDIDATE_DF_DIVISOR = 5
HITS_COMPARED = 10


def _group_statistics_sql(group_col: str) -> str:
    return f"""
WITH tokens AS {sql.TOKENS},
sizes AS (SELECT file_name, count(*) AS n, count(DISTINCT term) AS n_distinct FROM tokens GROUP BY file_name),
vocabularies AS (SELECT {group_col}, count(DISTINCT term) AS n_terms FROM tokens GROUP BY ALL)
SELECT {group_col}, count(*) AS n_docs, count(*) - count(n) AS n_termless, coalesce(sum(n), 0)::BIGINT AS n_tokens,
       coalesce(sum(n_distinct), 0)::BIGINT AS n_postings, coalesce(max(n_terms), 0) AS n_terms,
       coalesce(max(n), 0) AS max_tokens
FROM {sql.CORPUS_WITH_METADATA} LEFT JOIN sizes USING (file_name) LEFT JOIN vocabularies USING ({group_col}) GROUP BY {group_col}"""


COLLECTION_STATISTICS_SQL = _group_statistics_sql("collection")


def corpus_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents, tokens, postings and distinct terms in each collection."""
    return profiling.group_statistics(
        _materialize_packed_postings(Inputs(spark, data_dir)), "collection"
    )


VOCABULARY_GROWTH_SQL = f"""
WITH firsts AS (
    SELECT month, count(*) AS n FROM (SELECT min(month) AS month FROM {sql.TOKENS} GROUP BY term) GROUP BY month)
SELECT month, n_docs, n_tokens, n_terms, coalesce(n, 0) AS new_terms,
       CAST(sum(coalesce(n, 0)) OVER (ORDER BY month) AS BIGINT) AS vocabulary
FROM ({_group_statistics_sql("month")}) LEFT JOIN firsts USING (month)"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new terms per month, for index capacity planning."""
    return profiling.monthly_vocabulary(
        _materialize_packed_postings(Inputs(spark, data_dir))
    )


TERM_TRENDS_SQL = f"""
WITH uses AS (
    SELECT term, month, count(DISTINCT file_name) AS df, count(*) AS occurrences
    FROM {sql.TOKENS} WHERE term IN (SELECT entry FROM query_lines) GROUP BY ALL),
months AS (SELECT month, count(*) AS n_docs FROM {sql.CORPUS_WITH_METADATA} GROUP BY month),
cells AS (SELECT month, n_docs, unnest((SELECT list(DISTINCT term) FROM uses)) AS term FROM months)
SELECT term, month, coalesce(df, 0) AS df, coalesce(occurrences, 0) AS occurrences,
       coalesce(df, 0) / n_docs AS doc_share
FROM cells LEFT JOIN uses USING (term, month)"""


def query_term_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly document frequency and occurrence count of each saved-query term."""
    inputs = Inputs(spark, data_dir)
    query_postings = match_terms(inputs.postings("month"), inputs.table("query_lines"))
    return profiling.monthly_term_use(
        query_postings, document_count(inputs.catalogue, ["month"])
    )


STOP_LIST_AUDIT_SQL = f"""
WITH stripped AS (SELECT term AS entry, count(*) AS n FROM {sql.stripped_chunks("corpus_files")} GROUP BY term),
chunked AS (SELECT term AS entry, count(*) AS n FROM {sql.chunks("corpus_files")} GROUP BY term),
kept AS (SELECT term AS entry, count(*) AS n FROM {sql.TOKENS} GROUP BY term)
SELECT entry, coalesce(stripped.n, 0) AS removed_strip, coalesce(chunked.n, 0) AS removed_split,
       coalesce(kept.n, 0) AS leaked_split
FROM (SELECT DISTINCT entry FROM stop_words)
LEFT JOIN stripped USING (entry) LEFT JOIN chunked USING (entry) LEFT JOIN kept USING (entry)"""


def stop_list_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens each stopword removes and the occurrences that are still indexed."""
    inputs = Inputs(spark, data_dir)
    return format_report(
        profiling.audit_stop_list(inputs.corpus, inputs.table("stop_words")),
        "*",
        term="entry",
    )


HIGH_DF_TERMS_SQL = f"""
WITH counts AS (SELECT term, count(DISTINCT file_name) AS df, count(*) AS occurrences FROM {sql.TOKENS} GROUP BY term)
SELECT *, df / (SELECT sum(df) FROM counts) AS posting_share, term IN ({sql.STOP_ENTRIES}) AS listed
FROM counts WHERE df * {CANDIDATE_DF_DIVISOR} >= (SELECT count(*) FROM corpus_files)"""


def stop_word_candidates(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Find high-document-frequency terms that barely affect ranking, and write the new ones as a stopword list."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output, "proposed-stop-words")
    candidates = profiling.high_df_terms(
        inputs.postings(),
        inputs.catalogue.count(),
        CANDIDATE_DF_DIVISOR,
        inputs.stopwords,
    )
    write_word_lines(candidates.filter("NOT listed"), output)
    return candidates


def _top_hits_sql(index: str) -> str:
    return f"""(
    SELECT query_file, file_name, count(*) OVER (PARTITION BY query_file) AS n
    FROM {sql.with_rank(sql.scores_by_query(index), by="query_file")} QUALIFY rank <= {HITS_COMPARED})"""


_EXTENDED_STOP_LIST = f"{sql.STOP_ENTRIES} UNION SELECT term FROM ({HIGH_DF_TERMS_SQL})"
_EXTENDED_STOP_LIST_INDEX = sql.weights(
    sql.split_tokens("corpus_files", _EXTENDED_STOP_LIST),
    "SELECT count(*) FROM corpus_files",
)
STOP_LIST_IMPACT_SQL = f"""
WITH hits AS (
    SELECT query_file, earlier.n AS n_before, later.n AS n_after
    FROM {_top_hits_sql(sql.INDEX)} AS earlier
    FULL JOIN {_top_hits_sql(_EXTENDED_STOP_LIST_INDEX)} AS later USING (query_file, file_name))
SELECT query_file, coalesce(max(n_before), 0) AS matches_before, coalesce(max(n_after), 0) AS matches_after,
       count(n_before + n_after) AS hits_kept
FROM (SELECT DISTINCT query_file FROM query_lines) LEFT JOIN hits USING (query_file) GROUP BY query_file"""


def stop_list_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many matches and top hits each saved query would retain if ``stop_word_candidates`` were adopted."""
    inputs = Inputs(spark, data_dir)
    n_docs = inputs.catalogue.count()
    postings = materialize(inputs.postings(), "postings")
    candidates = profiling.high_df_terms(
        postings, n_docs, CANDIDATE_DF_DIVISOR, inputs.stopwords
    )
    extended_stopwords = (
        inputs.table("stop_words").select("term").union(candidates.select("term"))
    )
    candidate_weights = Corpus.of_documents(inputs.corpus).weigh(
        "split", extended_stopwords, read_once=True
    )
    before, after = (
        top_with_match_count(
            score_by_query(weights, inputs.saved_queries), HITS_COMPARED
        )
        for weights in (tfidf(postings, n_docs, read_once=True), candidate_weights)
    )
    return format_report(compare_rankings(before, after, inputs.query_ids), "*")


QUERY_AUDIT_SQL = f"""
WITH words AS (
    SELECT query_file, 'lines' AS reader, entry AS word FROM query_lines WHERE entry <> ''
    UNION SELECT query_file, 'tokens', word FROM {sql.explode_words("query_lines", "entry")})
SELECT words.*, coalesce(df, 0) AS df FROM words LEFT JOIN {sql.VOCABULARY} ON word = term"""


def query_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the words parsed from each saved query under both word-list formats, with their document frequencies."""
    inputs = Inputs(spark, data_dir)
    audit = profiling.audit_queries(
        inputs.table("query_lines").select("query_id", "term"), inputs.postings()
    )
    return format_report(audit, "*", term="word")


UNMATCHED_WORDS_SQL = f"""
WITH vocabulary AS {sql.VOCABULARY},
unknown AS (
    SELECT term AS word, lower(term) AS lowered, count(*) AS n_requests
    FROM {sql.REQUEST_TERMS} ANTI JOIN vocabulary USING (term) GROUP BY ALL),
term_gaps AS (
    SELECT term, df, place, left(term, place - 1) || substr(term, place + 1) AS rest
    FROM (SELECT *, unnest(range(1, length(term) + 1)) AS place FROM vocabulary)),
word_gaps AS (
    SELECT word, place, left(lowered, place - 1) || substr(lowered, place + 1) AS rest
    FROM (SELECT *, unnest(range(1, length(lowered) + 1)) AS place FROM unknown)),
near AS (
    SELECT word, term, df, 0 AS n_edits FROM unknown JOIN vocabulary ON lowered = term
    UNION ALL SELECT word, term, df, 1 FROM unknown JOIN term_gaps ON lowered = rest
    UNION ALL SELECT word, term, df, 1 FROM word_gaps JOIN vocabulary ON rest = term
    UNION ALL SELECT word, term, df, 1 FROM word_gaps JOIN term_gaps USING (place, rest))
SELECT word, n_requests, term AS suggestion, df AS suggestion_df FROM unknown LEFT JOIN near USING (word)
QUALIFY row_number() OVER (PARTITION BY word ORDER BY n_edits, df DESC, term) = 1"""


def unmatched_request_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List out-of-vocabulary search words with their request counts and spelling suggestions."""
    inputs = Inputs(spark, data_dir)
    requests = (
        inputs.table("search_requests").select("request_id", "query_text").distinct()
    )
    words = requests.select(F.explode(split_query_words("query_text")).alias("word"))
    vocabulary = materialize(document_frequency(inputs.postings()), "vocabulary")
    return suggest_spellings(
        words.groupBy("word").agg(F.count("*").alias("n_requests")), vocabulary
    )


def _materialize_packed_postings(inputs: Inputs) -> DataFrame:
    return materialize(
        pack_postings(inputs.corpus, "split", inputs.stopwords), "packed-postings"
    )
