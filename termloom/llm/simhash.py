"""Near-duplicate detection by SimHash fingerprints (Charikar, 2002).

Each text is read once. Matching then shuffles only distinct 64-bit fingerprints, however many
documents share them: ``pigeonring`` finds the edges and ``components`` the connected components.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.llm.components import connected_components
from termloom.llm.keepers import (
    drop_marked_duplicates,
    select_survivors,
    row_key,
    materialize_with_serial,
    with_survivors,
)
from termloom.llm.pigeonring import find_spanning_edges
from termloom.llm.workers import map_texts
from termloom.operators.joins import SkewedRows

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Long texts are shingled in chunks of about 1 MB, split at word boundaries.
STRETCH = re.compile(rb".{1,1000000}\S*", re.DOTALL)


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id, group_size, kept)`` for every row of ``(doc_id, text)``.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and are grouped into connected components. A component's id is its smallest
    ``doc_id``, whose row is marked ``kept``. Null ids sort last, and only one of several identical
    rows is kept. Null, empty and blank texts have fingerprint 0 and are linked like any other.
    Texts are not truncated, empty input gives empty output, and other columns are ignored.
    """
    marked = _mark_duplicates(docs, shingle_words, max_distance)
    return marked.select(
        "doc_id",
        "fingerprint",
        F.col("keep_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, one per component, with all columns unchanged."""
    return drop_marked_duplicates(
        docs, _mark_duplicates(docs, shingle_words, max_distance)
    )


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed integer: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and ASCII-lowercased. Every occurrence of a shingle is
    counted, and a text shorter than one shingle is treated as a single shingle.
    """
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def _shingles(text: bytes, width: int) -> Iterator[Iterator[bytes]]:
    words, n_words = [], 0
    for chunk in STRETCH.finditer(text):
        chunk_words = chunk[0].lower().split()
        words, n_words = words[
            max(0, len(words) - width + 1) :
        ] + chunk_words, n_words + len(chunk_words)
        yield map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    if 0 < n_words < width:
        yield iter([b" ".join(words)])


def _fingerprints(texts: pa.StringArray, width: int) -> pa.Array:
    return pa.array(
        [fingerprint(text, width) for text in texts.cast(pa.binary()).to_pylist()],
        pa.int64(),
    )


def _mark_duplicates(docs: DataFrame, width: int, max_distance: int) -> DataFrame:
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint_col = map_texts(
        docs.sparkSession, partial(_fingerprints, width=width), pa.int64()
    )
    fingerprints = materialize_with_serial(
        docs.select(row_key(), fingerprint_col.alias("fingerprint")), "fingerprints"
    )
    labels = connected_components(
        find_spanning_edges(fingerprints.select("fingerprint"), max_distance)
    )
    labels = labels.narrowed(
        labels.frame.select(F.col("node").alias("fingerprint"), "label")
    )
    labelled = SkewedRows(fingerprints, "fingerprint").look_up(labels, "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "fingerprint"))
    return with_survivors(labelled, ["label"], select_survivors(labelled, ["label"]))
