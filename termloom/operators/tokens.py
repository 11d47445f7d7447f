"""Tokenize texts and build word counts and postings."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import collect_in_order
from termloom.functions.text import (
    TokenizerProfile,
    term_frequencies,
    get_profile,
    split_non_empty,
)
from termloom.operators.word_lists import WordList, inline_if_small, remove_stopwords
from termloom.sources.scratch import materialize


def tokenize(
    texts: DataFrame, profile: str, stopwords: WordList | None = None
) -> DataFrame:
    """Replace ``text`` with ``term``, one row per occurrence. Other columns are passed through.

    With the stop words ``the`` and ``don't``, the text ``The, DON'T x=1`` gives:

    - ``strip``: ``dont x=1``. Punctuation is removed before stop word filtering.
    - ``split``: ``the x=1``. Stop words are filtered before splitting on punctuation.
    - ``split_ascii``: ``x 1``. Also splits on ASCII symbols, then filters stop words again.
    - ``whitespace``: ``the, x=1``. Punctuation is preserved.
    """
    tokens = _tokenize_with_offsets(
        texts, get_profile(profile), inline_if_small(stopwords)
    )
    return tokens.select(*_columns_except(texts, "text"), "term")


def extract_term_sequences(
    texts: DataFrame, profile: str, stopwords: WordList | None = None
) -> DataFrame:
    """Replace ``text`` with an array of its ``terms`` in their original order. Rows without terms may be dropped."""
    tokenizer = get_profile(profile)
    stopwords = inline_if_small(stopwords)
    passthrough_cols = _columns_except(texts, "text")
    if not isinstance(stopwords, DataFrame):
        return texts.select(
            *passthrough_cols, tokenizer.terms("text", stopwords).alias("terms")
        )
    texts_with_ids = materialize(
        texts.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts"
    )
    grouped_tokens = _tokenize_with_offsets(
        texts_with_ids, tokenizer, stopwords
    ).groupBy("_row", *passthrough_cols)
    return grouped_tokens.agg(
        collect_in_order("term", "_chunk", "_piece").alias("terms")
    ).drop("_row")


def word_count(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count tokens per group and term, returning ``(*by, term, occurrences)``."""
    return tokens.groupBy(*by, "term").agg(F.count("*").alias("occurrences"))


def term_frequency(tokens: DataFrame) -> DataFrame:
    """Aggregate tokens into ``(doc_id, term, tf)`` postings. A document may span any number of rows."""
    return word_count(tokens, ["doc_id"]).withColumnRenamed("occurrences", "tf")


def document_postings(
    docs: DataFrame, profile: str, stopwords: WordList | None = None
) -> DataFrame:
    """Replace ``text`` with ``term`` and ``tf``. The input must have one row per document.

    When the stop words can be inlined, terms are counted within each row, which avoids shuffling
    the largest table in a search job.
    """
    stopwords = inline_if_small(stopwords)
    passthrough_cols = _columns_except(docs, "text")
    if isinstance(stopwords, DataFrame):
        return word_count(
            tokenize(docs, profile, stopwords), passthrough_cols
        ).withColumnRenamed("occurrences", "tf")
    return docs.select(
        *passthrough_cols,
        F.inline(term_frequencies(get_profile(profile).terms("text", stopwords))),
    )


def pack_postings(
    docs: DataFrame, profile: str, stopwords: WordList | None = None
) -> DataFrame:
    """Replace ``text`` with ``postings array<struct<term, tf>>``, which is empty or null if there are no terms.

    The result has one row per document, so it also serves as the document list, and upserting
    a row replaces all of that document's terms.
    """
    stopwords = inline_if_small(stopwords)
    if isinstance(stopwords, DataFrame):
        postings = term_frequency(tokenize(docs, profile, stopwords))
        packed = postings.groupBy("doc_id").agg(
            F.collect_list(F.struct("term", "tf")).alias("postings")
        )
        return docs.drop("text").join(packed, "doc_id", "left")
    return docs.withColumn(
        "postings", term_frequencies(get_profile(profile).terms("text", stopwords))
    ).drop("text")


def unpack_postings(packed: DataFrame) -> DataFrame:
    """Explode ``postings`` into one row of ``term`` and ``tf`` per element."""
    return packed.select(*_columns_except(packed, "postings"), F.inline("postings"))


def union_postings(*postings: DataFrame) -> DataFrame:
    """Union the postings of corpora with disjoint document ids."""
    return reduce(DataFrame.unionByName, postings)


def _tokenize_with_offsets(
    texts: DataFrame, tokenizer: TokenizerProfile, stopwords: WordList
) -> DataFrame:
    """Return tokens with their ``_chunk`` and ``_piece`` positions. All steps fit in a single codegen stage."""
    rows = texts.select(
        *_columns_except(texts, "text"),
        F.posexplode(tokenizer.chunks("text")).alias("_chunk", "term"),
    )
    filtered_chunks = remove_stopwords(rows, stopwords)
    if not tokenizer.second_split:
        return filtered_chunks.withColumn("_piece", F.lit(0))
    subtokens = F.posexplode(split_non_empty("term", tokenizer.second_split)).alias(
        "_piece", "term"
    )
    tokens = filtered_chunks.select(
        *_columns_except(filtered_chunks, "term"), subtokens
    )
    return remove_stopwords(tokens, stopwords) if tokenizer.stop_again else tokens


def _columns_except(frame: DataFrame, column: str) -> list[str]:
    return [name for name in frame.columns if name != column]
