"""Streaming jobs, backfilled from the stored feeds. Each returns its result after the final micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.queries import sql_parts as sql
from termloom.queries.inputs import Inputs, format_report
from termloom.sources.scratch import new_scratch_path
from termloom.streaming.corpus import LiveFrequencies, LivePostings
from termloom.streaming.replay import replay_files, replay_rows
from termloom.streaming.searching import QueryAlerts, RequestAnswers
from termloom.streaming.totals import CommonWords, DailyRequestWords, WordCounts

ALERT_THRESHOLD = 0.2
WORDS_PER_DAY = 20


def stream_folder_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update word counts as uploaded files arrive in a watched folder."""
    inputs = Inputs(spark, data_dir)
    job = WordCounts(spark, new_scratch_path(spark, "word-counts"), inputs.stopwords)
    replay_files(job, inputs.table("inbox_files", spread=True))
    return job.result()


LIVE_COMMON_WORDS_SQL = f"SELECT * FROM {sql.COUNTS_BY_INPUT} WHERE common_count > 0"


def stream_common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the words common to both inputs as their lines arrive."""
    inputs = Inputs(spark, data_dir)
    job = CommonWords(spark, new_scratch_path(spark, "common-words"), inputs.stopwords)
    replay_rows(job, inputs.sides)
    return format_report(
        job.result(), "*", left_count="count_input1", right_count="count_input2"
    )


LIVE_POSTINGS_SQL = f"""
SELECT file_name, term, count(*) AS tf, change_id FROM {sql.split_tokens(sql.CHANGED_CORPUS)} GROUP BY ALL"""


def stream_postings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the corpus's stored term counts."""
    inputs = Inputs(spark, data_dir)
    job = LivePostings(spark, new_scratch_path(spark, "postings"), inputs.stopwords)
    job.create(inputs.corpus)
    replay_rows(job, inputs.table("file_changes"))
    return format_report(job.result(), "file_name", "term", "tf", "change_id")


LIVE_FREQUENCIES_SQL = f"""
SELECT *, ln(n_docs / df) AS idf
FROM (SELECT term, count(*) AS df, (SELECT count(*) FROM {sql.CHANGED_CORPUS}) AS n_docs
      FROM ({LIVE_POSTINGS_SQL}) GROUP BY term)"""


def stream_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update document frequencies and the corpus size from the change feed."""
    inputs = Inputs(spark, data_dir)
    job = LiveFrequencies(
        spark, new_scratch_path(spark, "frequencies"), inputs.stopwords
    )
    job.create(inputs.corpus)
    replay_rows(job, inputs.table("file_changes"))
    return job.result()


_DISTINCT_PUTS = "(SELECT DISTINCT change_id, file_name, text FROM file_changes WHERE action = 'put')"
ALERTS_SQL = f"""
WITH counted AS (SELECT change_id, file_name, term, count(*) AS tf FROM {sql.split_tokens(_DISTINCT_PUTS)} GROUP BY ALL),
weighted AS (
    SELECT *, (1 + ln(tf)) * ln((SELECT count(*) FROM corpus_files) / df) AS tfidf
    FROM counted JOIN {sql.VOCABULARY} USING (term))
SELECT change_id, query_file, file_name, score
FROM {sql.scores_by_query(sql.l2_normalize("weighted", "change_id"), query="change_id, query_file")}
WHERE round(score, 6) >= {ALERT_THRESHOLD}"""


def stream_query_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a document upserted by the change feed meets the score threshold for a saved query."""
    inputs = Inputs(spark, data_dir)
    job = QueryAlerts(
        spark,
        new_scratch_path(spark, "alerts"),
        inputs.saved_queries,
        ALERT_THRESHOLD,
        inputs.stopwords,
    )
    job.create(inputs.corpus)
    replay_rows(job, inputs.table("file_changes"))
    return format_report(job.result(), "*")


REQUEST_ANSWERS_SQL = f"""
SELECT request_id, count(rank) AS n_matches, arg_min(file_name, rank) AS best_file, arg_min(score, rank) AS best_score
FROM (SELECT DISTINCT request_id FROM search_requests) LEFT JOIN {sql.REQUEST_RANKINGS} USING (request_id)
GROUP BY request_id"""


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incoming search requests against a stored index and return each one's hit count and top document."""
    inputs = Inputs(spark, data_dir)
    job = RequestAnswers(spark, new_scratch_path(spark, "answers"))
    job.create(inputs.index())
    replay_rows(job, inputs.table("search_requests"))
    return format_report(job.result(), "*", best_id="best_file")


DAILY_WORDS_SQL = f"""
WITH counts AS (
    SELECT CAST(make_timestamp(epoch_us(coalesce(requested_at, logged_at))) AS DATE) AS day, word,
           count(DISTINCT request_id) AS n_requests
    FROM {sql.explode_words("search_requests", "query_text")} WHERE word NOT IN ({sql.STOP_ENTRIES}) GROUP BY ALL)
SELECT day, rank, word, n_requests FROM {sql.with_rank("counts", "n_requests DESC, word", by="day")}
WHERE rank <= {WORDS_PER_DAY}"""


def stream_request_words_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the most searched words per day, including late-arriving requests."""
    inputs = Inputs(spark, data_dir)
    job = DailyRequestWords(
        spark, new_scratch_path(spark, "daily-words"), inputs.stopwords
    )
    replay_rows(job, inputs.table("search_requests"))
    return format_report(
        job.top_words(WORDS_PER_DAY), "day", "rank", "word", "n_requests", term="word"
    )
