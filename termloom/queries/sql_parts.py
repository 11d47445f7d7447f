"""DuckDB SQL fragments shared by the ``*_SQL`` statements in the query modules."""

from __future__ import annotations

STOP_ENTRIES = "SELECT entry FROM stop_words"
QUERY_ENTRIES = "SELECT entry FROM query_lines WHERE query_file = 'query.txt'"
SAVED_QUERIES = "(SELECT DISTINCT query_file, entry AS term FROM query_lines)"
SCORE_ORDER = "round(score, 6) DESC, file_name"
CORPUS_WITH_METADATA = """(
    SELECT file_name, text, coalesce(collection, 'unfiled') AS collection,
           CAST(date_trunc('month', make_timestamp(epoch_us(modified_at))) AS DATE) AS month
    FROM corpus_files)"""
LINES = "(SELECT file_name, folder, line_no, line AS text FROM text_lines)"


def corpus_after_changes(predicate: str = "true") -> str:
    """Return SQL for the corpus after applying each file's latest change that satisfies ``predicate``."""
    return f"""(
    WITH winners AS (
        SELECT * FROM file_changes WHERE action IN ('put', 'delete') AND {predicate}
        QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY changed_at DESC, change_id DESC) = 1)
    SELECT file_name, collection, changed_at AS modified_at, text, change_id FROM winners WHERE action = 'put'
    UNION ALL
    SELECT file_name, collection, modified_at, text, NULL FROM corpus_files ANTI JOIN winners USING (file_name))"""


def explode_words(source: str, column: str) -> str:
    """Return SQL that explodes ``source`` into one row per trimmed, non-empty ``word`` in ``column``."""
    return rf"""(
    SELECT * FROM (
        SELECT * EXCLUDE (piece), regexp_replace(piece, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
        FROM (SELECT *, unnest(regexp_split_to_array({column}, '[ \r\n]')) AS piece FROM {source}))
    WHERE word <> '')"""


def split_on_spaces(entries_sql: str) -> str:
    """Return SQL that splits each ``entry`` selected by ``entries_sql`` into space-separated words."""
    return f"SELECT word FROM {explode_words(f'({entries_sql})', 'entry')}"


def chunks(
    source: str, text_expr: str = "text", separators: str = r"[ \t\n\r\f]"
) -> str:
    """Return SQL that explodes ``source`` into one row per lowercased, non-empty chunk, replacing ``text`` with ``term``."""
    return f"""(
    SELECT * FROM (
        SELECT * EXCLUDE (text), unnest(regexp_split_to_array(lower({text_expr}), '{separators}')) AS term FROM {source})
    WHERE term <> '')"""


def stripped_chunks(source: str) -> str:
    """Return SQL for the ``chunks`` of the text after removing punctuation."""
    return chunks(source, r"regexp_replace(text, '\p{P}', '', 'g')")


def strip_tokens(source: str) -> str:
    """Return SQL that tokenizes ``source`` with the ``strip`` profile."""
    return (
        f"(SELECT * FROM {stripped_chunks(source)} WHERE term NOT IN ({STOP_ENTRIES}))"
    )


def split_tokens(source: str, stopwords: str = STOP_ENTRIES) -> str:
    """Return SQL that tokenizes ``source`` with the ``split`` profile."""
    return _pieces(chunks(source), stopwords, r"\p{P}")


def positional_tokens(source: str, key: str) -> str:
    """Return SQL for ``(key, term, position)``: ``split`` profile tokens with 1-based positions within each text."""
    return rf"""(
    WITH chunked AS (
        SELECT {key}, unnest(parts) AS chunk, unnest(range(len(parts))) AS chunk_no
        FROM (SELECT {key}, regexp_split_to_array(lower(text), '[ \t\n\r\f]') AS parts FROM {source})),
    pieces AS (
        SELECT {key}, chunk_no, unnest(parts) AS term, unnest(range(len(parts))) AS piece_no
        FROM (SELECT *, regexp_split_to_array(chunk, '\p{{P}}') AS parts FROM chunked)
        WHERE chunk NOT IN ({STOP_ENTRIES}))
    SELECT {key}, term, row_number() OVER (PARTITION BY {key} ORDER BY chunk_no, piece_no) AS position
    FROM pieces WHERE term <> '')"""


def ascii_tokens(source: str) -> str:
    """Return SQL that tokenizes ``source`` with the ``split_ascii`` profile and a space-separated stopword list."""
    stopwords = split_on_spaces(STOP_ENTRIES)
    tokens = _pieces(
        chunks(source, separators=r"[ \n\r]"), stopwords, "[[:punct:][:space:]]"
    )
    return f"(SELECT * FROM {tokens} WHERE term NOT IN ({stopwords}))"


def weights(tokens: str, n_docs: str, doc: str = "file_name") -> str:
    """Return SQL that computes ``(doc, term, tf, df, tfidf, norm, weight)`` from ``tokens``."""
    return f"""(
    WITH counted AS (SELECT {doc}, term, count(*) AS tf FROM {tokens} GROUP BY ALL),
    with_df AS (SELECT *, count(*) OVER (PARTITION BY term) AS df FROM counted),
    with_tfidf AS (SELECT *, (1 + ln(tf)) * ln(({n_docs}) / df) AS tfidf FROM with_df)
    SELECT * FROM {l2_normalize("with_tfidf", doc)})"""


def l2_normalize(source: str, doc: str = "file_name") -> str:
    """Return SQL that adds each document's L2 ``norm`` and the normalized ``weight`` to rows with ``tfidf``."""
    return f"""(
    SELECT *, CASE WHEN norm > 0 THEN tfidf / norm ELSE 0 END AS weight
    FROM (SELECT *, sqrt(sum(tfidf * tfidf) OVER (PARTITION BY {doc})) AS norm FROM {source}))"""


def build_index(docs: str) -> str:
    """Return SQL for the ``weights`` of a table with one row per document, using the ``split`` profile."""
    return weights(split_tokens(docs), f"SELECT count(*) FROM {docs}")


def scores(index: str, query_terms: str = QUERY_ENTRIES, doc: str = "file_name") -> str:
    """Return SQL that computes ``(doc, score)`` for a single query."""
    return f"(SELECT {doc}, sum(weight) AS score FROM {index} WHERE term IN ({query_terms}) GROUP BY ALL)"


def scores_by_query(
    index: str, queries: str = SAVED_QUERIES, query: str = "query_file"
) -> str:
    """Return SQL that computes ``(query, file_name, score, n_matched)`` for multiple queries."""
    return f"""(
    SELECT {query}, file_name, sum(weight) AS score, count(*) AS n_matched
    FROM {index} JOIN {queries} USING (term) GROUP BY ALL)"""


def with_rank(source: str, order_by: str = SCORE_ORDER, by: str = "") -> str:
    """Return SQL that prepends a ``rank`` column to ``source``, optionally partitioned by ``by``."""
    return f"(SELECT row_number() OVER ({by and f'PARTITION BY {by}'} ORDER BY {order_by}) AS rank, * FROM {source})"


def _pieces(chunks_sql: str, stopwords: str, separators: str) -> str:
    return f"""(
    SELECT * FROM (
        SELECT * EXCLUDE (term), unnest(regexp_split_to_array(term, '{separators}')) AS term
        FROM {chunks_sql} AS chunked WHERE chunked.term NOT IN ({stopwords}))
    WHERE term <> '')"""


CHANGED_CORPUS = corpus_after_changes()
TOKENS = split_tokens(CORPUS_WITH_METADATA)
VOCABULARY = (
    f"(SELECT term, count(DISTINCT file_name) AS df FROM {TOKENS} GROUP BY term)"
)
INDEX = build_index("corpus_files")
SAVED_SCORES = scores_by_query(INDEX)
SAVED_RANKINGS = with_rank(SAVED_SCORES, by="query_file")
REQUEST_TERMS = f"(SELECT DISTINCT request_id, word AS term FROM {explode_words('search_requests', 'query_text')})"
REQUEST_RANKINGS = with_rank(
    scores_by_query(INDEX, REQUEST_TERMS, "request_id"), by="request_id"
)
COUNTS_BY_INPUT = f"""(
    SELECT term, count(*) FILTER (folder = 'input1') AS count_input1,
           count(*) FILTER (folder = 'input2') AS count_input2, least(count_input1, count_input2) AS common_count
    FROM {strip_tokens(LINES)} GROUP BY term)"""
COMMON_WORDS = (
    f"(SELECT term, common_count FROM {COUNTS_BY_INPUT} WHERE common_count > 0)"
)
