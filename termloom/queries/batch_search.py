"""Batch search for saved queries, logged requests and query-by-example."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termloom.operators import expansion, phrases, results, retrieval
from termloom.operators.inverted_lists import prune_index
from termloom.operators.joins import SizedFrame, prune_scan
from termloom.operators.ranking import rank_documents, top_documents
from termloom.operators.scoring import (
    relevance_by_query,
    score_all_terms,
    score_by_query,
)
from termloom.operators.weights import document_count
from termloom.plans.maintenance import PostingsStore
from termloom.queries import sql_parts as sql
from termloom.queries.inputs import Inputs, resolve_output_path, format_report
from termloom.sources.filesystem import PathLike
from termloom.sources.index_files import load_index, save_index
from termloom.sources.scratch import new_scratch_path, store

HITS_PER_QUERY = 10
HITS_PER_REQUEST = 5
HITS_PER_EXAMPLE = 5
KEYWORDS_PER_EXAMPLE = 3
SUGGESTIONS_PER_QUERY = 10
PRUNING_TOLERANCE = 0.05

SAVED_HITS_SQL = f"""
SELECT query_file, rank, file_name, score, count(*) OVER (PARTITION BY query_file) AS n_matches
FROM {sql.SAVED_RANKINGS} QUALIFY rank <= {HITS_PER_QUERY}"""


def search_batch(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Save the index once, run every saved query against it, and write the top hits to a table."""
    inputs = Inputs(spark, data_dir)
    output = resolve_output_path(spark, output, "hits")
    scores = _score_from_saved_index(
        inputs.index().select("doc_id", "term", "weight"), inputs.saved_queries
    )
    hits = results.top_with_match_count(scores, HITS_PER_QUERY)
    return store(
        format_report(hits, "query_file", "rank", "file_name", "score", "n_matches"),
        output,
    )


def search_pruned_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved queries against a pruned index, with a bounded score loss per matched term."""
    inputs = Inputs(spark, data_dir)
    index = prune_index(inputs.index(), PRUNING_TOLERANCE)
    return _format_hits(
        _get_top_hits(_score_from_saved_index(index, inputs.saved_queries))
    )


ALL_TERMS_HITS_SQL = f"""
WITH lengths AS (SELECT query_file, count(*) AS n_matched FROM {sql.SAVED_QUERIES} WHERE term <> '' GROUP BY ALL),
complete AS (SELECT * FROM {sql.SAVED_SCORES} JOIN lengths USING (query_file, n_matched))
SELECT query_file, rank, file_name, score FROM {sql.with_rank("complete", by="query_file")}"""


def search_all_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved query, rank the documents that contain all of its terms."""
    inputs = Inputs(spark, data_dir)
    return _format_hits(
        rank_documents(
            score_all_terms(inputs.weighted(), inputs.saved_queries), ["query_id"]
        )
    )


SNIPPETS_SQL = rf"""
WITH hits AS (SELECT * FROM {sql.SAVED_RANKINGS} WHERE rank <= {HITS_PER_QUERY}),
lines AS (
    SELECT file_name, unnest(range(1, len(parts) + 1)) AS line_no, unnest(parts) AS text
    FROM (SELECT file_name, regexp_split_to_array(text, '\r\n|\r|\n') AS parts FROM corpus_files)),
line_scores AS (
    SELECT query_file, file_name, line_no, count(DISTINCT term) AS n_words
    FROM {sql.split_tokens("lines")} JOIN {sql.SAVED_QUERIES} USING (term) GROUP BY ALL)
SELECT query_file, rank, file_name, score, line_no, text AS snippet
FROM hits JOIN line_scores USING (query_file, file_name) JOIN lines USING (file_name, line_no)
QUALIFY row_number() OVER (PARTITION BY query_file, file_name ORDER BY n_words DESC, line_no) = 1"""


def search_snippets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each saved query, with the best-matching line of each as a snippet."""
    inputs = Inputs(spark, data_dir)
    hits = _get_top_hits(score_by_query(inputs.weighted(), inputs.saved_queries))
    hits_with_snippets = results.with_snippets(
        hits,
        inputs.table("corpus_files"),
        inputs.saved_queries,
        "split",
        inputs.stopwords,
    )
    return _format_hits(hits_with_snippets, "line_no", "snippet")


FACETS_SQL = f"""
SELECT query_file, collection, count(*) AS n_matches, count(*) / max(n_docs) AS match_share,
       avg(score) AS mean_score, max(score) AS max_score
FROM {sql.SAVED_SCORES}
JOIN (SELECT *, count(*) OVER (PARTITION BY collection) AS n_docs FROM {sql.CORPUS_WITH_METADATA}) USING (file_name)
GROUP BY ALL"""


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each saved query's matches by collection."""
    inputs = Inputs(spark, data_dir)
    facet_cols = ["collection"]
    scores = score_by_query(
        inputs.weighted(*facet_cols), inputs.saved_queries, facet_cols
    )
    return format_report(
        results.facet_matches(
            scores, document_count(inputs.catalogue, facet_cols), "collection"
        ),
        "*",
    )


_RANKINGS_AFTER = sql.with_rank(
    sql.scores_by_query(sql.build_index(sql.CHANGED_CORPUS)), by="query_file"
)
RANK_CHANGES_SQL = f"""
SELECT query_file, file_name, earlier.rank AS rank_before, later.rank AS rank_after
FROM (SELECT * FROM {sql.SAVED_RANKINGS} WHERE rank <= {HITS_PER_QUERY}) AS earlier
FULL JOIN (SELECT * FROM {_RANKINGS_AFTER} WHERE rank <= {HITS_PER_QUERY}) AS later USING (query_file, file_name)"""


def ranking_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved query's top hits before and after applying the change feed. Each text is tokenized once."""
    inputs = Inputs(spark, data_dir)
    postings_store = PostingsStore(
        spark, new_scratch_path(spark, "counts"), inputs.stopwords
    )
    postings_store.create(inputs.corpus)
    before = _get_top_hits(
        score_by_query(postings_store.weigh(read_once=True), inputs.saved_queries)
    )
    postings_store.merge(inputs.table("file_changes"))
    after = _get_top_hits(
        score_by_query(postings_store.weigh(read_once=True), inputs.saved_queries)
    )
    return format_report(results.rank_changes(before, after), "*")


RANKING_QUALITY_SQL = f"""
WITH relevant AS (
    SELECT DISTINCT query_file, file_name FROM judgments SEMI JOIN corpus_files USING (file_name) WHERE grade >= 2),
placed AS (
    SELECT query_file, file_name, rank, row_number() OVER (PARTITION BY query_file ORDER BY rank NULLS LAST) AS nth
    FROM relevant LEFT JOIN {sql.SAVED_RANKINGS} USING (query_file, file_name))
SELECT query_file, count(file_name) AS n_relevant, count(*) FILTER (rank <= 10) / 10 AS precision_at_10,
       coalesce(sum(nth / rank), 0) / nullif(count(file_name), 0) AS average_precision
FROM (SELECT DISTINCT query_file FROM query_lines) LEFT JOIN placed USING (query_file) GROUP BY query_file"""


def ranking_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision@10 and average precision for each saved query from the relevance judgments."""
    inputs = Inputs(spark, data_dir)
    judgments = results.get_valid_judgments(
        inputs.table("judgments"), inputs.query_ids, inputs.catalogue
    )
    metrics = results.evaluate_rankings(
        score_by_query(inputs.weighted(), inputs.saved_queries),
        judgments,
        inputs.query_ids,
        10,
    )
    return format_report(metrics, "*", precision="precision_at_10")


RELATED_TERMS_SQL = f"""
WITH index AS {sql.INDEX},
candidates AS (
    SELECT query_file, term, sum(score * weight) AS affinity, count(*) AS n_files
    FROM {sql.scores_by_query("index")} JOIN index USING (file_name)
    ANTI JOIN {sql.SAVED_QUERIES} USING (query_file, term) GROUP BY ALL)
SELECT query_file, rank, term, affinity, n_files
FROM {sql.with_rank("candidates", "round(affinity, 6) DESC, term", by="query_file")}
WHERE rank <= {SUGGESTIONS_PER_QUERY}"""


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each saved query, suggest the highest-weighted terms from its matching documents."""
    inputs = Inputs(spark, data_dir)
    related = expansion.related_terms(
        inputs.stored_index(), inputs.saved_queries, SUGGESTIONS_PER_QUERY
    )
    return format_report(
        related, "query_file", "rank", "term", "affinity", "n_files", n_docs="n_files"
    )


def _expansion_step_sql(step: int) -> str:
    previous_cte = f"entries{step - 1}"
    return f"""
candidates{step} AS (
    SELECT query_file, term, sum(weight) AS total
    FROM {sql.with_rank(sql.scores_by_query("index", previous_cte), by="query_file")} JOIN index USING (file_name)
    ANTI JOIN {previous_cte} USING (query_file, term) WHERE rank <= 5 GROUP BY ALL),
entries{step} AS MATERIALIZED (
    SELECT * FROM {previous_cte} UNION ALL SELECT query_file, term, {step}, rank
    FROM {sql.with_rank(f"candidates{step}", "round(total, 6) DESC, term", by="query_file")} WHERE rank <= 2),"""


FEEDBACK_HITS_SQL = f"""
WITH index AS MATERIALIZED {sql.INDEX},
entries0 AS (SELECT *, 0 AS step, 0 AS place FROM {sql.SAVED_QUERIES}),{"".join(map(_expansion_step_sql, (1, 2, 3)))}
additions AS (
    SELECT query_file, coalesce(list(term ORDER BY step, place) FILTER (step > 0), []) AS added_terms
    FROM entries3 GROUP BY query_file)
SELECT query_file, rank, file_name, score, added_terms
FROM {sql.with_rank(sql.scores_by_query("index", "entries3"), by="query_file")} JOIN additions USING (query_file)
WHERE rank <= {HITS_PER_QUERY}"""


def search_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each saved query with three rounds of pseudo-relevance feedback, then rerun the search."""
    inputs = Inputs(spark, data_dir)
    return _format_hits(
        expansion.search_with_feedback(
            inputs.stored_index(), inputs.saved_queries, HITS_PER_QUERY
        ),
        "added_terms",
    )


REQUEST_HITS_SQL = f"""
SELECT request_id, rank, file_name, score FROM {sql.REQUEST_RANKINGS} WHERE rank <= {HITS_PER_REQUEST}"""


def search_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top hits for each request in the search log."""
    inputs = Inputs(spark, data_dir)
    return format_report(
        retrieval.answer_requests(
            inputs.stored_index(), inputs.table("search_requests"), HITS_PER_REQUEST
        ),
        "*",
    )


SIMILAR_FILES_SQL = f"""
WITH index AS (SELECT * FROM {sql.INDEX} WHERE df >= 2),
keywords AS (
    SELECT file_name AS example_file, term FROM {sql.with_rank("index", "round(weight, 6) DESC, term", by="file_name")}
    WHERE rank <= {KEYWORDS_PER_EXAMPLE}),
others AS (SELECT * FROM {sql.scores_by_query("index", "keywords", "example_file")} WHERE file_name <> example_file)
SELECT example_file, rank, file_name, score FROM {sql.with_rank("others", by="example_file")}
WHERE rank <= {HITS_PER_EXAMPLE}"""


def search_by_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar documents for each document, using its top keywords as the query."""
    index = Inputs(spark, data_dir).stored_index("df")
    similar = retrieval.similar_documents(index, KEYWORDS_PER_EXAMPLE, HITS_PER_EXAMPLE)
    return format_report(
        similar, "example_file", "rank", "file_name", "score", example_id="example_file"
    )


PHRASE_MATCHES_SQL = f"""
WITH placed AS MATERIALIZED {sql.positional_tokens("corpus_files", "file_name")},
asked AS {sql.positional_tokens("(SELECT DISTINCT query_text, query_text AS text FROM search_requests)", "query_text")},
phrases AS (SELECT DISTINCT list(term ORDER BY position) AS terms FROM asked GROUP BY query_text HAVING count(*) > 1),
slots AS (
    SELECT array_to_string(terms, ' ') AS phrase, len(terms) AS n_slots, len(list_distinct(terms)) AS n_terms,
           unnest(terms) AS term, unnest(range(len(terms))) AS slot FROM phrases),
uses AS MATERIALIZED (
    SELECT * FROM slots JOIN placed USING (term)
    QUALIFY count(DISTINCT term) OVER (PARTITION BY phrase, file_name) = n_terms),
runs AS (
    SELECT phrase, file_name, count(*) AS occurrences
    FROM (SELECT phrase, file_name, position - slot FROM uses GROUP BY ALL HAVING count(*) = max(n_slots))
    GROUP BY ALL),
nearest AS (
    SELECT phrase, file_name, opening.n_terms, opening.position AS span_start, later.term, min(later.position) AS reach
    FROM uses AS opening JOIN uses AS later USING (phrase, file_name)
    WHERE later.position >= opening.position GROUP BY ALL),
spans AS (
    SELECT phrase, file_name, span_start, max(reach) - span_start + 1 AS span
    FROM nearest GROUP BY phrase, file_name, span_start HAVING count(*) = max(n_terms))
SELECT phrase, file_name, coalesce(occurrences, 0) AS occurrences, span, span_start
FROM spans LEFT JOIN runs USING (phrase, file_name)
QUALIFY row_number() OVER (PARTITION BY phrase, file_name ORDER BY span, span_start) = 1"""


def search_phrases(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Save a positional index and use it to find exact phrase and proximity matches for each request."""
    inputs = Inputs(spark, data_dir)
    path = resolve_output_path(spark, output, "positions")
    save_index(phrases.position_index(inputs.corpus, "split", inputs.stopwords), path)
    requests = inputs.table("search_requests").withColumnRenamed("query_text", "text")
    query_phrases = phrases.distinct_phrases(requests, "split", inputs.stopwords)
    return format_report(
        phrases.match_phrases(load_index(spark, path), query_phrases), "*"
    )


def _score_from_saved_index(index: DataFrame, queries: SizedFrame) -> DataFrame:
    """Save and reload an index, then score the queries using only the reloaded copy."""
    path = new_scratch_path(index.sparkSession, "index")
    save_index(index, path)
    return relevance_by_query(
        prune_scan(load_index(index.sparkSession, path), queries, "term"), queries
    )


def _get_top_hits(scores: DataFrame) -> DataFrame:
    return top_documents(scores.drop("n_matched"), HITS_PER_QUERY, ["query_id"])


def _format_hits(ranked: DataFrame, *extra_cols: str) -> DataFrame:
    return format_report(
        ranked, "query_file", "rank", "file_name", "score", *extra_cols
    )
