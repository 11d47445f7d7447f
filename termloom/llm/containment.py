"""Size-partitioned MinHash sketches for finding short items inside long texts.

The containment of an item in a document is the fraction of the item's distinct word shingles that
appear in the document. Jaccard similarity would miss a short item in a long document, so the two sides
are sketched differently and, as in Zhu et al. (2016), each size partition has its own parameters:

- Items are partitioned by shingle count. Each item's sketch holds its k smallest hashes, where k is
  slightly more than the number of shingles a document may be missing from the partition's largest item.
- A document's sketch holds all its hashes up to the largest hash in the partition's sketches, so it
  grows with the document. Partitions whose items are too large for the document are skipped.

A contained item therefore always shares a known minimum number of sketch hashes with the document, so
there are no false negatives. Candidates are verified by comparing the text of all shared shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from termloom.llm.words import (
    GOLDEN_GAMMA,
    group_into_lists,
    mix64,
    unicode_words,
    word_hashes,
)

# Sketch hashes a contained item is guaranteed to share, so a single common phrase does not produce a candidate.
MIN_EXPECTED_HITS = 2
FILTER_SLOTS_PER_HASH = 16


class Shingles:
    """Word shingles for a batch of texts. Text ``i`` has the shingles at ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.StringArray, width: int):
        words = unicode_words(texts)
        unigram_hashes = word_hashes(words.values)
        text_indices = words.owners
        n_windows = max(0, len(unigram_hashes) - width + 1)
        self._words, self._width = words.values, width
        self._first_words = np.flatnonzero(
            text_indices[:n_windows] == text_indices[width - 1 :]
        )
        rolling_hashes = reduce(
            lambda acc, i: acc * GOLDEN_GAMMA + unigram_hashes[i:][:n_windows],
            range(width),
            0,
        )
        self.hashes = mix64(rolling_hashes[self._first_words])
        self.bounds = np.searchsorted(self._first_words, words.bounds)

    def hashes_of(self, text_idx: int) -> np.ndarray:
        return self.hashes[self.bounds[text_idx] : self.bounds[text_idx + 1]]

    def spelled_out(
        self, text_idx: int, hash_filter: np.ndarray | None = None
    ) -> set[bytes]:
        """Return a text's distinct shingles as byte strings, optionally only those with a hash in ``hash_filter``."""
        starts = self._first_words[self.bounds[text_idx] : self.bounds[text_idx + 1]]
        if hash_filter is not None:
            starts = starts[np.isin(self.hashes_of(text_idx), hash_filter)]
        words = (self._words.take(starts + offset) for offset in range(self._width))
        return set(pc.binary_join_element_wise(*words, b" ").unique().to_pylist())


@dataclass(frozen=True)
class SizePartition:
    """Sketches of similarly sized items, stored as sorted ``hashes`` with a parallel ``items`` array."""

    hashes: np.ndarray
    items: np.ndarray
    # Bitmap prefilter indexed by the low bits of the sketch hashes. Lets most document hashes skip the binary search.
    sieve: np.ndarray
    smallest_container: int

    @classmethod
    def of(
        cls, sketches: dict[int, np.ndarray], min_doc_shingles: int
    ) -> SizePartition:
        hashes = np.concatenate(list(sketches.values()))
        items = np.repeat(list(sketches), [len(sketch) for sketch in sketches.values()])
        bitmap = np.zeros(1 << (FILTER_SLOTS_PER_HASH * len(hashes)).bit_length(), bool)
        bitmap[hashes & (len(bitmap) - 1)] = True
        order = np.argsort(hashes)
        return cls(
            hashes[order],
            items[order],
            np.packbits(bitmap, bitorder="little"),
            min_doc_shingles,
        )

    def hits(self, docs: Shingles) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(doc, items, counts)``: the items whose sketches overlap a document, and the shared hash counts."""
        indices = np.flatnonzero(docs.hashes <= self.hashes[-1])
        slots = docs.hashes[indices] & (8 * len(self.sieve) - 1)
        indices = indices[self.sieve[slots >> 3] >> (slots & 7) & 1 == 1]
        indices = indices[
            self.hashes[np.searchsorted(self.hashes, docs.hashes[indices])]
            == docs.hashes[indices]
        ]
        bounds = np.searchsorted(indices, docs.bounds)
        for doc in np.flatnonzero(
            (np.diff(bounds) > 0) & (np.diff(docs.bounds) >= self.smallest_container)
        ).tolist():
            shared = np.unique(docs.hashes[indices[bounds[doc] : bounds[doc + 1]]])
            ranges = zip(
                self.hashes.searchsorted(shared),
                self.hashes.searchsorted(shared, "right"),
            )
            yield doc, *np.unique(
                np.concatenate([self.items[start:end] for start, end in ranges]),
                return_counts=True,
            )


class Sketches:
    """MinHash sketches for a set of items, partitioned into power-of-two size classes."""

    def __init__(self, items: Shingles, min_containment: float):
        distinct_hashes = [
            np.unique(items.hashes_of(item)) for item in range(len(items.bounds) - 1)
        ]
        sizes = np.array([len(hashes) for hashes in distinct_hashes], np.int64)
        min_overlap = (
            np.ceil(np.round(min_containment * sizes, 9)).astype(np.int64).clip(min=1)
        )
        max_missing = sizes - min_overlap
        size_classes = np.frexp(sizes)[1]

        self._partitions = []
        self._min_hits = np.zeros_like(sizes)
        for size_class in np.unique(size_classes[sizes > 0]):
            members = np.flatnonzero(size_classes == size_class)
            sketch_size = max_missing[members].max() + MIN_EXPECTED_HITS
            self._min_hits[members] = (
                np.minimum(sketch_size, sizes[members]) - max_missing[members]
            )
            sketches = {
                item: distinct_hashes[item][:sketch_size] for item in members.tolist()
            }
            self._partitions.append(
                SizePartition.of(sketches, min_overlap[members].min())
            )

    @property
    def n_bytes(self) -> int:
        arrays = (
            array
            for part in self._partitions
            for array in (part.hashes, part.items, part.sieve)
        )
        return self._min_hits.nbytes + sum(array.nbytes for array in arrays)

    def candidates(self, docs: Shingles) -> dict[int, list[int]]:
        """Map documents to their candidate items, omitting documents with none. There are no false negatives."""
        items_by_doc = defaultdict(list)
        for partition in self._partitions:
            for doc, items, counts in partition.hits(docs):
                items_by_doc[doc] += items[counts >= self._min_hits[items]].tolist()
        return {doc: items for doc, items in sorted(items_by_doc.items()) if items}


def have_candidates(
    texts: pa.StringArray, sketches: Sequence[Sketches], width: int
) -> pa.BooleanArray:
    """Return a boolean mask of the texts that may contain any of the sketched items."""
    docs = Shingles(texts, width)
    mask = np.zeros(len(texts), bool)
    mask[[doc for block in sketches for doc in block.candidates(docs)]] = True
    return pa.array(mask)


class ContainmentIndex:
    """An index of items, with sketches for candidate generation and shingle text for verification."""

    def __init__(
        self, ids: pa.Array, texts: pa.StringArray, width: int, min_containment: float
    ):
        self._ids = ids
        self._width = width
        self._min_containment = min_containment
        self._items = Shingles(texts, width)
        self.sketches = Sketches(self._items, min_containment)

    @property
    def match_type(self) -> pa.StructType:
        return pa.struct({"item_id": self._ids.type, "containment": pa.float64()})

    def search(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the items contained in each text."""
        docs = Shingles(texts, self._width)
        matches = np.fromiter(
            self._verified(docs),
            [("doc", np.int64), ("item", np.int64), ("share", np.float64)],
        )
        arrays = [self._ids.take(matches["item"]), pa.array(matches["share"])]
        return group_into_lists(
            pa.StructArray.from_arrays(arrays, type=self.match_type),
            matches["doc"],
            len(texts),
        )

    def _verified(self, docs: Shingles) -> Iterator[tuple[int, int, float]]:
        """Yield verified ``(doc, item, containment)`` matches, scanning each document once for all its candidates."""
        for doc, items in self.sketches.candidates(docs).items():
            doc_shingles = docs.spelled_out(
                doc, np.concatenate([self._items.hashes_of(item) for item in items])
            )
            for item in items:
                item_shingles = self._items.spelled_out(item)
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self._min_containment:
                    yield doc, item, containment
