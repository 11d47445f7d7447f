"""License detection: find license mentions and license texts or notices, including modified copies.

All patterns (phrases and templates) are compiled into one generalized suffix automaton. Streaming a
document's words through it yields their matching statistics (the longest match ending at each word)
at a cost independent of the number of templates. Long matches that occur in the same order in the
document and a template are then chained, and a chain covering most of its template becomes a span.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from termloom.llm.license_templates import PHRASES, TEMPLATES
from termloom.llm.suffix_automaton import SuffixAutomaton
from termloom.llm.words import Words, ascii_words
from termloom.llm.workers import map_texts, with_struct_fields

MIN_COVERAGE = 0.8
MIN_MATCH_WORDS = 4
# Maximum number of document words, such as names and years, between consecutive matches in a chain.
MAX_GAP_WORDS = 40
# Templates shorter than this must match in full, because a single word can change their meaning.
MIN_CHAINED_WORDS = 20

MENTION_TYPE = pa.struct({"label": pa.string(), "first_word": pa.int64()})
SPAN_TYPE = pa.struct(
    [*MENTION_TYPE, ("end_word", pa.int64()), ("coverage", pa.float64())]
)
SCAN_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "mentions": pa.list_(MENTION_TYPE),
        "spans": pa.list_(SPAN_TYPE),
        "score": pa.float64(),
    }
)

LabelledTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    phrases: LabelledTexts = PHRASES,
    templates: LabelledTexts = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Match ``text`` against the ``(label, text)`` patterns and add the result columns. Word offsets are 0-based.

    - ``n_words``: the word count. A word is a run of digits, ASCII letters and non-ASCII characters.
      Matching is case-insensitive for ASCII letters only.
    - ``mentions``: ``(label, first_word)`` for every exact occurrence of a phrase.
    - ``spans``: ``(label, first_word, end_word, coverage)`` for each span that covers at least
      ``min_coverage`` of a template's words. Among overlapping spans, the one with the highest count of
      covered minus missing words is kept; ties are broken by start offset, then by template order.
    - ``score``: the maximum coverage of any template, even if it is below ``min_coverage``.

    Each row is scanned in full and independently, so duplicate rows are preserved and empty input
    produces empty output. Null or empty text has no words, no matches and a score of 0.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(
        LicenseScanner(phrases, templates, min_coverage)
    )
    scan_results = map_texts(
        docs.sparkSession, lambda texts: scanner.value.scan(texts), SCAN_TYPE
    )
    return with_struct_fields(docs, scan_results, SCAN_TYPE)


class MatchChain(NamedTuple):
    """One or more exact matches against pattern ``wording``, covering ``n_covered`` words up to ``wording_end``."""

    first_word: int
    end_word: int
    wording: int
    wording_end: int
    n_covered: int


class LicenseScanner:
    """Matches texts against one automaton of token ID sequences, with phrases indexed before templates."""

    def __init__(
        self, phrases: LabelledTexts, templates: LabelledTexts, min_coverage: float
    ):
        patterns = [*dict.fromkeys(phrases), *templates]
        words = ascii_words(pa.array([text for _, text in patterns], pa.string()))
        encoded = words.values.dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._wordings = pa.LargeListArray.from_arrays(
            words.bounds, encoded.indices
        ).to_pylist()
        if not self._wordings or not all(self._wordings):
            raise ValueError(
                "a scan needs a phrase or a template, and each of them needs a word"
            )
        self._labels = [label for label, _ in patterns]
        self._n_phrases = len(patterns) - len(templates)
        self._min_coverage = min_coverage
        self._shortest_match = min(MIN_MATCH_WORDS, *map(len, self._wordings))
        self._automaton = SuffixAutomaton(self._wordings)

    def scan(self, texts: pa.StringArray) -> pa.StructArray:
        words = ascii_words(texts)
        matches = [[] for _ in range(len(texts))]
        for row, first_word, tokens in self._known_runs(words):
            matches[row] += self._matches(tokens, first_word)
        return pa.array(
            map(self._findings, np.diff(words.bounds).tolist(), matches), SCAN_TYPE
        )

    def _known_runs(self, words: Words) -> Iterator[tuple[int, int, list[int]]]:
        """Yield ``(row, first_word, tokens)`` for each run of in-vocabulary words long enough to match.

        Out-of-vocabulary words are skipped, since they would only reset the automaton to its root.
        """
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        in_vocab = tokens >= 0
        continues_run = np.concatenate([[False], in_vocab]) & np.append(in_vocab, False)
        continues_run[words.bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_run[:-1])
        ends = np.flatnonzero(in_vocab & ~continues_run[1:]) + 1
        starts, ends = (
            offsets[ends - starts >= self._shortest_match] for offsets in (starts, ends)
        )
        rows = np.searchsorted(words.bounds, starts, "right") - 1
        for row, first_word, start, end in np.stack(
            [rows, starts - words.bounds[rows], starts, ends], 1
        ).tolist():
            yield row, first_word, tokens[start:end].tolist()

    def _matches(self, tokens: list[int], first_word: int) -> Iterator[MatchChain]:
        """Yield full matches of phrases and short templates, and maximal matches of long templates, by end offset."""
        for n_read, (state, length) in enumerate(
            self._automaton.matching_statistics(tokens), 1
        ):
            if length < self._shortest_match:
                continue
            end = first_word + n_read
            for pattern_id in self._automaton.whole_sequences(state, length):
                if not self._is_chained(pattern_id):
                    size = len(self._wordings[pattern_id])
                    yield MatchChain(end - size, end, pattern_id, size, size)
            if length < MIN_MATCH_WORDS:
                continue
            for (pattern_id, offset), size in self._automaton.occurrences(
                state, length, MIN_MATCH_WORDS
            ).items():
                can_extend = n_read < len(tokens) and self._wordings[pattern_id][
                    offset : offset + 1
                ] == [tokens[n_read]]
                if not can_extend and self._is_chained(pattern_id):
                    yield MatchChain(end - size, end, pattern_id, offset, size)

    def _findings(self, n_words: int, matches: list[MatchChain]) -> tuple:
        mentions = sorted(match for match in matches if match.wording < self._n_phrases)
        chains = self._chains(
            [match for match in matches if match.wording >= self._n_phrases]
        )
        spans = self._disjoint(
            [chain for chain in chains if self._coverage(chain) >= self._min_coverage]
        )
        return (
            n_words,
            [(self._labels[match.wording], match.first_word) for match in mentions],
            [
                (
                    self._labels[span.wording],
                    span.first_word,
                    span.end_word,
                    self._coverage(span),
                )
                for span in spans
            ],
            max(map(self._coverage, chains), default=0.0),
        )

    def _chains(self, matches: list[MatchChain]) -> list[MatchChain]:
        """Return the highest-coverage chain ending at each match."""
        chains = defaultdict(list)
        for match in matches:
            best = match
            candidates = (
                chains[match.wording] if self._is_chained(match.wording) else []
            )
            for chain in takewhile(
                lambda prev: match.first_word - prev.end_word <= MAX_GAP_WORDS,
                reversed(candidates),
            ):
                gain = min(
                    match.n_covered,
                    match.end_word - chain.end_word,
                    match.wording_end - chain.wording_end,
                )
                if gain > 0 and chain.n_covered + gain > best.n_covered:
                    best = match._replace(
                        first_word=chain.first_word, n_covered=chain.n_covered + gain
                    )
            chains[match.wording].append(best)
        return [chain for pattern_chains in chains.values() for chain in pattern_chains]

    def _disjoint(self, chains: list[MatchChain]) -> list[MatchChain]:
        def priority_key(chain: MatchChain) -> tuple[int, int, int]:
            return (
                2 * chain.n_covered - len(self._wordings[chain.wording]),
                -chain.first_word,
                -chain.wording,
            )

        spans: list[MatchChain] = []
        for chain in sorted(chains, key=priority_key, reverse=True):
            index = bisect_left(spans, chain.end_word, key=lambda span: span.first_word)
            if index == 0 or spans[index - 1].end_word <= chain.first_word:
                spans.insert(index, chain)
        return spans

    def _is_chained(self, pattern_id: int) -> bool:
        return (
            pattern_id >= self._n_phrases
            and len(self._wordings[pattern_id]) >= MIN_CHAINED_WORDS
        )

    def _coverage(self, chain: MatchChain) -> float:
        return chain.n_covered / len(self._wordings[chain.wording])
