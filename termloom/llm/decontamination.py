"""Benchmark decontamination using size-partitioned MinHash containment search.

The benchmark index (see ``containment``) is broadcast, so the documents are never shuffled. A
benchmark too large to broadcast is split into blocks. Sketches are much smaller than full indexes,
so the sketches of many blocks prefilter the corpus in a single pass, and only the candidate
documents are then searched block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.containment import ContainmentIndex, Sketches, have_candidates
from termloom.llm.keepers import drop_marked_duplicates, row_key
from termloom.llm.workers import decode_utf8_array, map_texts
from termloom.operators.joins import (
    SizedFrame,
    broadcast_limit,
    materialize_sized,
    estimate_size,
)
from termloom.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Peak indexing memory per byte of benchmark text. The worst case is one-letter words.
INDEX_SIZE_FACTOR = 32


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return ``(doc_id, item_id, containment)`` for each benchmark item found in a document.

    ``docs`` has columns ``(doc_id, text)`` and ``benchmark`` has ``(item_id, text)``; other columns
    are ignored. ``containment`` is the exact fraction of the item's distinct shingles that occur in
    the document. Words are lowercased runs of letters and digits, so case, punctuation and
    whitespace do not matter. Texts are not truncated. On either side, a text that is null, empty or
    shorter than a shingle never matches. IDs are passed through and may be null or duplicated:
    duplicate documents are each reported, while duplicate items are reported once. The result is
    empty if either input is empty.
    """
    search = _BenchmarkSearch(benchmark, shingle_words, min_containment)
    return search.matches(docs).select("row_key.doc_id", "item_id", "containment")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the rows with no ``find_contamination`` match, preserving all columns.

    A join is only needed when the benchmark is split into multiple blocks.
    """
    return _BenchmarkSearch(benchmark, shingle_words, min_containment).clean_rows(docs)


class _BenchmarkSearch:
    """Containment search over a benchmark split into blocks whose indexes each fit the broadcast limit."""

    def __init__(self, benchmark: DataFrame, width: int, min_containment: float):
        if width < 1 or not 0 < min_containment <= 1:
            raise ValueError(
                "a shingle needs at least one word, and the containment must be over 0 and at most 1"
            )
        self._spark = benchmark.sparkSession
        self._width = width
        self._min_containment = min_containment
        items = benchmark.select(
            "item_id", F.col("text").cast("binary").alias("text")
        ).dropna(subset="text")
        self._blocks = list(
            self._halved(materialize_sized(items.distinct(), "benchmark"))
        )

    def matches(self, docs: DataFrame) -> DataFrame:
        """Return ``(row_key, item_id, containment)``, destroying each broadcast index before building the next."""
        if len(self._blocks) == 1:
            return self._matches_in(docs, self._shared_index(self._blocks[0]))
        match_dfs = []
        for blocks, sketches in self._screens():
            candidate_docs = self._suspects(docs, sketches)
            for index in map(self._shared_index, blocks):
                match_dfs.append(
                    materialize(
                        self._matches_in(candidate_docs, index), "benchmark-matches"
                    )
                )
                index.destroy()
        return reduce(DataFrame.union, match_dfs)

    def clean_rows(self, docs: DataFrame) -> DataFrame:
        if len(self._blocks) == 1:
            return docs.filter(
                F.size(self._items_in_text(self._shared_index(self._blocks[0]))) == 0
            )
        return drop_marked_duplicates(
            docs, self.matches(docs).withColumn("kept", F.lit(False))
        )

    def _screens(self) -> Iterator[tuple[list[DataFrame], list[Sketches]]]:
        """Yield batches of blocks and their sketches, sized so that the sketches fit in one broadcast."""
        blocks, sketches = [], []
        for block in self._blocks:
            block_sketches = self._index(block).sketches
            if blocks and sum(
                sketch.n_bytes for sketch in (*sketches, block_sketches)
            ) > broadcast_limit(self._spark):
                yield blocks, sketches
                blocks, sketches = [], []
            blocks.append(block)
            sketches.append(block_sketches)
        yield blocks, sketches

    def _suspects(self, docs: DataFrame, sketches: list[Sketches]) -> DataFrame:
        sketches_bc = self._spark.sparkContext.broadcast(sketches)
        width = self._width
        is_candidate = map_texts(
            self._spark,
            lambda texts: have_candidates(texts, sketches_bc.value, width),
            pa.bool_(),
        )
        candidate_docs = materialize(
            docs.select("doc_id", "text").filter(is_candidate), "benchmark-suspects"
        )
        sketches_bc.destroy()
        return candidate_docs

    def _matches_in(
        self, docs: DataFrame, index: Broadcast[ContainmentIndex]
    ) -> DataFrame:
        return docs.select(row_key(), self._items_in_text(index).alias("items")).select(
            "row_key", F.inline("items")
        )

    def _halved(self, items: SizedFrame, depth: int = 0) -> Iterator[DataFrame]:
        if items.n_rows <= 1 or items.n_bytes * INDEX_SIZE_FACTOR <= broadcast_limit(
            self._spark
        ):
            yield items.frame
            return
        in_first_half = F.xxhash64(F.lit(depth), "item_id", "text") < 0
        for predicate in (in_first_half, ~in_first_half):
            yield from self._halved(
                estimate_size(items.frame.filter(predicate)), depth + 1
            )

    def _index(self, block: DataFrame) -> ContainmentIndex:
        ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
        return ContainmentIndex(
            ids, decode_utf8_array(texts), self._width, self._min_containment
        )

    def _shared_index(self, block: DataFrame) -> Broadcast[ContainmentIndex]:
        return self._spark.sparkContext.broadcast(self._index(block))

    def _items_in_text(self, index: Broadcast[ContainmentIndex]) -> Column:
        return map_texts(
            self._spark,
            lambda texts: index.value.search(texts),
            pa.list_(index.value.match_type),
        )
