import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import license_templates as wording
from termloom.llm import queries
from termloom.llm.licenses import MIN_COVERAGE, LicenseScanner, scan_licenses
from termloom.llm.suffix_automaton import SuffixAutomaton
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)

SCANNER = LicenseScanner(wording.PHRASES, wording.TEMPLATES, MIN_COVERAGE)
TOKENS = st.lists(st.integers(0, 2), min_size=1, max_size=12)


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.encode().lower().decode()
    )


def reference_mentions(words):
    phrases = [(label, text.split()) for label, text in wording.PHRASES]
    return [
        (label, pos)
        for pos in range(len(words))
        for label, phrase in phrases
        if words[pos : pos + len(phrase)] == phrase
    ]


def scan(text):
    return SCANNER.scan(pa.array([text])).to_pylist()[0]


def common_suffix_length(left, right):
    return max(
        size
        for size in range(min(len(left), len(right)) + 1)
        if not size or left[-size:] == right[-size:]
    )


@settings(deadline=None, max_examples=400)
@given(
    st.lists(TOKENS, min_size=1, max_size=4), st.lists(st.integers(0, 3), max_size=20)
)
def test_suffix_automaton_matches_brute_force(sequences, tokens):
    automaton = SuffixAutomaton(sequences)
    positions = [
        (seq_id, end)
        for seq_id, seq in enumerate(sequences)
        for end in range(1, len(seq) + 1)
    ]
    for n_read, (state, length) in enumerate(automaton.matching_statistics(tokens), 1):
        suffix_lengths = {
            (seq_id, end): common_suffix_length(
                tokens[:n_read], sequences[seq_id][:end]
            )
            for seq_id, end in positions
        }
        assert length == max(suffix_lengths.values())
        assert automaton.occurrences(state, length, 2) == {
            pos: size for pos, size in suffix_lengths.items() if size >= 2
        }
        full_matches = [
            seq_id
            for seq_id, seq in enumerate(sequences)
            if suffix_lengths[seq_id, len(seq)] == len(seq)
        ]
        assert sorted(automaton.whole_sequences(state, length)) == full_matches


VOCABULARY = "MIT license Apache general public under the GNU licenseé x".split()


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(VOCABULARY), max_size=25).map("-\n".join),
        min_size=1,
        max_size=4,
    )
)
def test_finds_all_mentions_without_crossing_text_boundaries(texts):
    for text, result in zip(texts, SCANNER.scan(pa.array(texts)).to_pylist()):
        assert [
            tuple(mention.values()) for mention in result["mentions"]
        ] == reference_mentions(reference_tokenize(text))


def test_distinguishes_similar_license_templates():
    for label, text in wording.TEMPLATES:
        span = {
            "label": label,
            "first_word": 30,
            "end_word": 30 + len(reference_tokenize(text)),
            "coverage": 1.0,
        }
        assert scan(f"{generate_text(1, 30)} {text} {generate_text(2, 30)}")[
            "spans"
        ] == [span]


def test_edited_license_yields_single_span():
    # The company name is fictional.
    edited = wording.MIT.replace(
        "the authors or\ncopyright holders", "Example Widgets Ltd"
    ).replace("merge, ", "")
    (span,) = scan(edited.replace("\n", "\n * "))["spans"]
    n_words = len(reference_tokenize(wording.MIT))
    assert span == {
        "label": "mit",
        "first_word": 0,
        "end_word": n_words - 3,
        "coverage": (n_words - 6) / n_words,
    }


def test_reordered_or_distant_fragments_yield_no_span():
    words = reference_tokenize(wording.MIT)
    first = " ".join(words[:80])
    second = " ".join(words[80:])
    for text in (f"{second} {first}", f"{first} {generate_text(3, 200)} {second}"):
        result = scan(text)
        assert result["spans"] == [] and result["score"] == pytest.approx(0.5, abs=0.05)


def test_edge_case_rows(spark):
    long_text = (
        f"{generate_text(4, 200_000)} {wording.ISC * 3} Released under the MIT License."
    )
    docs = frame(
        spark,
        [(None, None), (1, ""), (2, "mit license"), (2, "mit license"), (3, long_text)],
    )
    result_df = scan_licenses(with_conflicting_columns(docs, "n_words", "spans"))
    expected = [
        (None, 0, [], [], 0.0),
        (1, 0, [], [], 0.0),
        *[(2, 2, ["mit"], [], 0.0)] * 2,
    ]
    expected.append(
        (
            3,
            len(reference_tokenize(long_text)),
            ["mit"],
            ["isc", "isc", "isc", "mit"],
            1.0,
        )
    )
    assert_same_rows(
        result_df.selectExpr(
            "doc_id", "n_words", "mentions.label AS named", "spans.label", "score"
        ),
        expected,
    )
    assert scan_licenses(frame(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small_dir):
    expected = []
    for doc_id, text in read_table_rows(small_dir, "documents", "doc_id", "text"):
        mentions = reference_mentions(words := reference_tokenize(text))
        positions = [pos for _, pos in mentions]
        labels = ",".join(sorted({label for label, _ in mentions}))
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                min(positions, default=None),
                max(positions, default=None),
                labels,
            )
        )
    rows = queries.license_findings(spark, small_dir).collect()
    assert_same_rows([row[:6] for row in rows], expected)
    assert all(
        set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        for row in rows
    )
    assert any(row.labels == "cc-by-nc" for row in rows)
