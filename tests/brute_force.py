"""Pure Python reference implementations of the core logic, written for clarity rather than speed."""

from __future__ import annotations

import math
import re
import string
import unicodedata
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from itertools import groupby

CONTROL_OR_SPACE = "".join(map(chr, range(0x21)))


def split_by(text: str, is_separator: Callable[[str], bool]) -> list[str]:
    return [
        "".join(chars)
        for is_separator_run, chars in groupby(text, is_separator)
        if not is_separator_run
    ]


def is_punctuation(character: str) -> bool:
    return unicodedata.category(character).startswith("P")


def terms(text: str | None, profile: str, stopwords: Collection[str] = ()) -> list[str]:
    text = text or ""
    if profile == "strip":
        text = "".join(split_by(text, is_punctuation))
    separators = " \n\r" if profile == "split_ascii" else " \t\n\r\f"
    words = [
        word
        for word in split_by(text.lower(), separators.__contains__)
        if word not in stopwords
    ]
    if profile == "split":
        return [token for word in words for token in split_by(word, is_punctuation)]
    if profile == "split_ascii":
        delimiters = string.punctuation + string.whitespace
        return [
            token
            for word in words
            for token in split_by(word, delimiters.__contains__)
            if token not in stopwords
        ]
    return words


def parse_words(text: str | None) -> set[str]:
    return {
        token.strip(CONTROL_OR_SPACE) for token in re.split("[ \r\n]", text or "")
    } - {""}


def index(
    texts: Mapping, stopwords: Collection[str] = (), profile: str = "split"
) -> dict[object, dict[str, float]]:
    counts_by_doc = {
        doc: Counter(terms(text, profile, stopwords)) for doc, text in texts.items()
    }
    doc_freq = Counter(
        term for term_counts in counts_by_doc.values() for term in term_counts
    )
    vectors = {}
    for doc, term_counts in counts_by_doc.items():
        tfidf = {
            term: (1 + math.log(tf)) * math.log(len(texts) / doc_freq[term])
            for term, tf in term_counts.items()
        }
        norm = math.hypot(*tfidf.values())
        vectors[doc] = {
            term: value / norm if norm else 0.0 for term, value in tfidf.items()
        }
    return vectors


def scores(vectors: Mapping, query: Collection[str]) -> dict[object, float]:
    matched = {
        doc: [vector[term] for term in set(query) if term in vector]
        for doc, vector in vectors.items()
    }
    return {doc: sum(weights) for doc, weights in matched.items() if weights}


def rank_documents(vectors: Mapping, query: Collection[str]) -> list[tuple]:
    ranked = sorted(
        scores(vectors, query).items(),
        key=lambda match: (-round(match[1], 6), match[0]),
    )
    return [(rank, doc, score) for rank, (doc, score) in enumerate(ranked, 1)]


def folder_documents(inbox_rows: list[tuple]) -> dict[str, str]:
    visible = [
        (path, content)
        for path, _, content in inbox_rows
        if "/" not in path and path[0] not in "._"
    ]
    return {
        path: content.decode(errors="replace").removeprefix("\N{BYTE ORDER MARK}")
        for path, content in visible
    }


def corpus_texts(tables: Mapping[str, list[tuple]]) -> dict[str, str | None]:
    return {name: text for name, _, _, text in tables["corpus_files"]}


def stop_entries(tables: Mapping[str, list[tuple]]) -> set[str]:
    return {entry for _, entry in tables.get("stop_words", [])}


def saved_queries(tables: Mapping[str, list[tuple]]) -> dict[str, set[str]]:
    lines = tables["query_lines"]
    return {
        name: {entry for query, _, entry in lines if query == name}
        for name, _, _ in lines
    }


def corpus_index(tables: Mapping[str, list[tuple]]) -> dict[object, dict[str, float]]:
    return index(corpus_texts(tables), stop_entries(tables))
