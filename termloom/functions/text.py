"""Expressions that tokenize raw text into terms."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex character classes that the tokenizer profiles split on or strip.
WHITESPACE = r"[ \t\n\r\f]"
SPACE_OR_LINE_END = r"[ \n\r]"
UNICODE_PUNCTUATION = r"\p{P}"
ASCII_PUNCTUATION_OR_WHITESPACE = r"[\p{Punct}\s]"

LINE_END = r"\r\n|\r|\n"

# A query word is delimited by spaces or line breaks and excludes leading and trailing control characters.
QUERY_WORD_PATTERN = r"[^\x00-\x20](?:[^ \n\r]*[^\x00-\x20])?"


@dataclass(frozen=True)
class TokenizerProfile:
    """A tokenizer configuration.

    Every profile lowercases the text, splits it into *chunks* on ``first_split`` and removes stop
    words. Optionally, it strips the ``deleted`` characters first, splits the remaining chunks on
    ``second_split``, and removes stop words a second time (``stop_again``).
    """

    first_split: str
    deleted: str | None = None
    second_split: str | None = None
    stop_again: bool = False

    def chunks(self, text: Column | str) -> Column:
        """Split a text into lowercase chunks."""
        if self.deleted:
            text = F.regexp_replace(text, self.deleted, "")
        return split_non_empty(F.lower(text), self.first_split)

    def terms(self, text: Column | str, stopwords: Sequence[str] = ()) -> Column:
        """Tokenize a text into an array of terms in their original order. Null text yields null."""
        terms = _remove_stopwords(self.chunks(text), stopwords)
        if self.second_split:
            # Every second_split pattern matches ".", so the chunks can be joined on it and split in one call.
            terms = split_non_empty(F.array_join(terms, "."), self.second_split)
        return _remove_stopwords(terms, stopwords) if self.stop_again else terms


PROFILES = {
    "whitespace": TokenizerProfile(WHITESPACE),
    "strip": TokenizerProfile(WHITESPACE, deleted=UNICODE_PUNCTUATION),
    "split": TokenizerProfile(WHITESPACE, second_split=UNICODE_PUNCTUATION),
    "split_ascii": TokenizerProfile(
        SPACE_OR_LINE_END, second_split=ASCII_PUNCTUATION_OR_WHITESPACE, stop_again=True
    ),
}


def get_profile(name: str) -> TokenizerProfile:
    """Look up a tokenizer profile by name."""
    if name not in PROFILES:
        raise ValueError(
            f"unknown tokenizer profile {name!r}; choose one of {sorted(PROFILES)}"
        )
    return PROFILES[name]


def split_non_empty(text: Column | str, separators: str) -> Column:
    """Split a text on a regex character class, dropping empty tokens."""
    return F.regexp_extract_all(text, F.lit(f"[^{separators}]+"), 0)


def split_query_words(text: Column | str) -> Column:
    """Split a query on spaces and line breaks into distinct, trimmed words, preserving case."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(QUERY_WORD_PATTERN), 0))


def hash_words(words: Column | str) -> Column:
    """Return a 16-byte hash of an array of words. The words must not contain spaces."""
    return F.unhex(F.substring(F.sha2(F.concat_ws(" ", words), 256), 1, 32))


def term_frequencies(terms: Column) -> Column:
    """Aggregate each row's array of terms into a sorted ``array<struct<term, tf>>``."""

    def run_length(start: Column, end: Column) -> Column:
        return (end - start).cast("long").alias("tf")

    return _evaluate_once(
        F.sort_array(terms), lambda sorted_terms: _runs(sorted_terms, run_length)
    )


def term_positions(terms: Column) -> Column:
    """Aggregate each row's array of terms into a sorted ``array<struct<term, positions>>``. Positions are 1-based."""

    def group_by_term(occurrences: Column) -> Column:
        def collect_positions(start: Column, end: Column) -> Column:
            return F.slice(occurrences, start + 1, end - start)["position"].alias(
                "positions"
            )

        return _evaluate_once(
            occurrences["term"],
            lambda sorted_terms: _runs(sorted_terms, collect_positions),
        )

    indexed_terms = F.transform(
        terms, lambda term, i: F.struct(term.alias("term"), (i + 1).alias("position"))
    )
    return _evaluate_once(F.sort_array(indexed_terms), group_by_term)


def decode_utf8(content: Column | str) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD and stripping a leading byte-order mark."""
    content = F.col(content) if isinstance(content, str) else content
    text = F.make_valid_utf8(content.cast("string"))
    return F.when(
        text.startswith("\N{BYTE ORDER MARK}"), F.substr(text, F.lit(2))
    ).otherwise(text)


def _remove_stopwords(words: Column, stopwords: Sequence[str]) -> Column:
    return F.filter(words, lambda word: ~word.isin(*stopwords)) if stopwords else words


def _runs(
    sorted_terms: Column, aggregate: Callable[[Column, Column], Column]
) -> Column:
    """Return a struct of the term and ``aggregate(start, end)`` for each run of equal terms."""

    def is_boundary(i: Column) -> Column:
        return ~F.get(sorted_terms, i).eqNullSafe(F.get(sorted_terms, i - 1))

    def build_runs(boundaries: Column) -> Column:
        def build_run(end: Column, run_idx: Column) -> Column:
            start = boundaries[run_idx]
            return F.struct(sorted_terms[start].alias("term"), aggregate(start, end))

        return F.transform(F.slice(boundaries, 2, F.size(boundaries)), build_run)

    return _evaluate_once(
        F.filter(F.sequence(F.lit(0), F.array_size(sorted_terms)), is_boundary),
        build_runs,
    )


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` to a lambda variable so that lambdas in ``body`` do not recompute it per element."""
    return F.transform(F.array(value), body)[0]
