import re

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from termloom.llm import workers
from termloom.llm.words import ascii_words, unicode_words, word_hashes
from tests.comparing import collect_rows
from tests.llm.samples import frame

TEXTS = st.lists(st.text("aZ9 .-\n\x00éÉ«\u00a0語😀", max_size=30), max_size=6)


def to_word_lists(words):
    values = [word.decode() for word in words.values.to_pylist()]
    return [values[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_ascii_words_match_reference_regex(texts):
    expected = [
        re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text.encode().lower().decode())
        for text in texts
    ]
    assert to_word_lists(ascii_words(pa.array(["skipped", *texts])[1:])) == expected


@settings(deadline=None)
@given(TEXTS)
def test_unicode_words_match_reference_regex(texts):
    expected = [
        regex.findall(r"(?V1)\p{Han}|[[\p{L}\p{N}]--\p{Han}]+", text.lower())
        for text in texts
    ]
    assert to_word_lists(unicode_words(pa.array(texts, pa.string()))) == expected


@settings(deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=20), max_size=40),
    st.sampled_from([None, 3, 8, 9]),
)
def test_hashes_are_equal_iff_word_prefixes_are_equal(words, max_bytes):
    hashes = word_hashes(pa.array(words, pa.binary()), max_bytes).tolist()
    prefixes = [word[:max_bytes] for word in words]
    assert len(set(hashes)) == len(set(prefixes)) == len(set(zip(hashes, prefixes)))


def test_slices_respect_size_limit_and_preserve_values(monkeypatch):
    monkeypatch.setattr(workers, "SLICE_BYTES", 100)
    values = pa.array(["x" * size for size in (5, 500, 0, 40, 40, 40, 1)])
    chunks = list(workers.slices(values))
    assert pa.concat_arrays(chunks) == values
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)


def test_map_texts_replaces_nulls_and_invalid_utf8(spark):
    # The input is synthetic and deliberately contains invalid UTF-8.
    df = frame(spark, [(b"a\xffb",), (None,)], "text binary").selectExpr(
        "string(text) AS text"
    )
    result_df = df.select(workers.map_texts(spark, lambda texts: texts, pa.string()))
    assert sorted(collect_rows(result_df)) == [("",), ("a\ufffdb",)]
