"""Phrase and proximity search on a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termloom.functions.text import hash_words, term_positions
from termloom.operators.joins import (
    SizedFrame,
    SkewedRows,
    materialize_sized,
    prune_scan,
    skew_join,
)
from termloom.operators.tokens import extract_term_sequences
from termloom.operators.weights import document_frequency
from termloom.operators.word_lists import WordList
from termloom.sources.scratch import materialize

# Greater than any real position. Used when a term has no next occurrence.
POSITION_SENTINEL = 1 << 40


def position_index(
    docs: DataFrame, profile: str, stopwords: WordList | None = None
) -> DataFrame:
    """Build a ``(doc_id, term, positions)`` index. Positions are 1-based and assigned after stop word removal."""
    sequences = extract_term_sequences(
        docs.select("doc_id", "text"), profile, stopwords
    )
    return sequences.select("doc_id", F.inline(term_positions(F.col("terms"))))


def distinct_phrases(
    texts: DataFrame, profile: str, stopwords: WordList | None = None
) -> DataFrame:
    """Tokenize each ``text`` row and return the distinct ``terms`` sequences that have at least two terms."""
    return (
        extract_term_sequences(texts.select("text").distinct(), profile, stopwords)
        .filter("size(terms) > 1")
        .distinct()
    )


def match_phrases(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``(phrase, doc_id, occurrences, span, span_start)`` for documents that contain all terms of a phrase.

    ``occurrences`` counts exact phrase matches, including overlapping ones. ``span`` and ``span_start``
    are the length and start position of the shortest window that contains every term in any order,
    with ties going to the earliest window. ``index`` is a materialized ``position_index``.
    """
    phrases = materialize_sized(
        phrases.withColumn("phrase_id", hash_words("terms")), "phrases"
    )
    phrase_terms = phrases.frame.select(
        "phrase_id", F.inline(term_positions(F.col("terms"))).alias("term", "slots")
    )
    phrase_terms = materialize_sized(phrase_terms, "phrase-terms")
    postings = materialize_sized(
        skew_join(
            prune_scan(index, phrase_terms, "term"), phrase_terms, "term", "left_semi"
        ),
        "positions",
    )

    candidate_terms = skew_join(
        _find_candidates(postings, phrase_terms), phrase_terms, "phrase_id"
    )
    grouped = (
        SkewedRows(candidate_terms, ["doc_id", "term"])
        .look_up(postings)
        .groupBy("phrase_id", "doc_id", "n_terms")
    )
    matches = grouped.agg(
        F.collect_list(F.struct("slots", "positions")).alias("uses")
    ).filter("size(uses) = n_terms")
    match_stats = matches.withColumns(
        {"occurrences": _count_occurrences(), "tightest": _shortest_span()}
    ).drop("uses")

    phrase_texts = phrases.narrowed(
        phrases.frame.select("phrase_id", F.array_join("terms", " ").alias("phrase"))
    )
    result = SkewedRows(
        materialize(match_stats, "phrase-matches"), "phrase_id"
    ).look_up(phrase_texts)
    return result.select("phrase", "doc_id", "occurrences", "tightest.*")


def _find_candidates(postings: SizedFrame, phrase_terms: SizedFrame) -> DataFrame:
    """Return ``(phrase_id, doc_id, n_terms)`` for the documents that contain a phrase's two rarest terms.

    Candidates come only from the rarest term's posting list, so common terms add no cost unless
    every term in the phrase is common.
    """
    doc_freqs = postings.narrowed(document_frequency(postings.frame))
    terms_with_freq = SkewedRows(phrase_terms.frame, "term").look_up(doc_freqs, "left")
    phrase_window = Window.partitionBy("phrase_id")
    rarest_first = phrase_window.orderBy(F.asc_nulls_first("df"), "term")
    ranked_terms = terms_with_freq.select(
        "phrase_id",
        "term",
        F.coalesce(F.lead("term").over(rarest_first), "term").alias("second"),
        F.count("*").over(phrase_window).alias("n_terms"),
        F.row_number().over(rarest_first).alias("turn"),
    )
    rarest_matches = skew_join(
        postings.frame.select("doc_id", "term"), ranked_terms.filter("turn = 1"), "term"
    )
    rarest_matches = rarest_matches.select(
        "phrase_id", "doc_id", "n_terms", F.col("second").alias("term")
    )
    candidates = SkewedRows(rarest_matches, ["doc_id", "term"]).look_up(
        postings, "left_semi"
    )
    return materialize(candidates.drop("term"), "candidates")


def _count_occurrences() -> Column:
    """Count exact phrase matches by intersecting the start offsets implied by each term's positions in ``uses``."""
    starts = "flatten(transform(uses, use -> transform(use.slots, slot -> transform(use.positions, at -> at - slot))))"
    common_starts = f"aggregate({starts}, CAST(NULL AS array<int>), (kept, own) -> coalesce(array_intersect(kept, own), own))"
    return F.size(F.expr(common_starts)).cast("long")


def _shortest_span() -> Column:
    """Compute ``(span, span_start)`` with a single sliding-window pass over the positions in ``uses``.

    The window initially ends at the maximum of the terms' first positions. Whenever its start advances
    past a position, its end is extended to cover the next occurrence of that term.
    """
    sorted_positions = f"""sort_array(flatten(transform(uses, use -> transform(
        use.positions, (at, n) -> struct(bigint(at) AS at, coalesce(get(use.positions, n + 1), {POSITION_SENTINEL}L) AS next)))))"""
    return F.expr(f"""aggregate(
        {sorted_positions},
        struct(bigint(array_max(transform(uses, use -> use.positions[0]))) AS reach,
               struct({POSITION_SENTINEL}L AS span, 0L AS span_start) AS best),
        (sweep, step) -> struct(
            greatest(sweep.reach, step.next) AS reach,
            least(sweep.best, struct(sweep.reach - step.at + 1 AS span, step.at AS span_start)) AS best),
        sweep -> sweep.best)""")
