"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into ``m`` segments arranged in a ring. If two fingerprints differ in at most ``d``
bits, there is a start segment from which every chain of ``l`` consecutive segments differs in at
most ``l * d / m`` bits (the chain's budget). This is applied twice, with no false negatives:

1. Blocking: the longest chain with a one-bit budget matches in all segments but one. The matching
   segments form the bucket key: 32 bits for ``d = 3``, versus 16 with the pigeonhole principle.
2. Filtering: a candidate pair must be within each longer chain's budget before its full distance is computed.

Oversized buckets are repeatedly split on the bits that still vary within them until they are small
enough, and each task emits only a spanning forest of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.words import offsets_to_parent_indices
from termloom.llm.workers import prepare_workers, slices
from termloom.operators.joins import SkewedRows, materialize_sized
from termloom.session import get_shuffle_parallelism
from termloom.sources.scratch import materialize

BITS = 64
MAX_SUPPORTED_DISTANCE = 10
# Maximum bucket size for pairwise comparison. Splitting can always reduce a bucket to 2 ** distance fingerprints.
MAX_BUCKET = 1 << MAX_SUPPORTED_DISTANCE
# Each 8-byte fingerprint explodes into dozens of bucket entries, so size tasks by entry count, not input size.
ENTRIES_PER_TASK = 2_000_000


@dataclass(frozen=True)
class Ring:
    """Segment layout and chain budgets for a maximum Hamming distance. Bitmasks are signed 64-bit integers."""

    max_distance: int

    @property
    def n_segments(self) -> int:
        return 2 * (self.max_distance + 1)

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.n_segments

    def longest_chain(self, budget: int) -> int:
        """Return the length of the longest chain whose budget is at most ``budget``."""
        return max(
            length
            for length in range(self.n_segments + 1)
            if self.budget(length) <= budget
        )

    def chain(self, start: int, length: int) -> int:
        """Return the bitmask of ``length`` consecutive segments beginning at ``start``."""
        segment_offsets = (
            np.arange(BITS) * self.n_segments // BITS - start
        ) % self.n_segments
        return int.from_bytes(
            np.packbits(segment_offsets < length, bitorder="little"),
            "little",
            signed=True,
        )

    def keys(self) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` blocking keys. A pair within every budget from ``start`` matches on one of its masks."""
        length = self.longest_chain(1)
        if not self.budget(length):
            return [(0, self.chain(0, length))]
        return [
            (start, self.chain(start, length) & ~self.chain(start + wildcard, 1))
            for start in range(self.n_segments)
            for wildcard in range(self.longest_chain(0), length)
        ]

    def checks(self) -> list[tuple[np.ndarray, int]]:
        """Return ``(masks by start, budget)`` filters by increasing chain length. The last checks the full distance."""
        return [
            (
                np.array(
                    [
                        self.chain(start, self.longest_chain(budget))
                        for start in range(self.n_segments)
                    ]
                ),
                budget,
            )
            for budget in range(min(1, self.max_distance), self.max_distance + 1)
        ]


def find_spanning_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return ``(left, right)`` edges spanning the connected components of the fingerprint similarity graph.

    Two distinct fingerprints are adjacent in that graph if their Hamming distance is at most ``max_distance``.
    """
    if not 0 <= max_distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"the distance must be from 0 to {MAX_SUPPORTED_DISTANCE} bits, not {max_distance}"
        )
    ring = Ring(max_distance)
    keys = F.expr(
        f"array({', '.join(f'struct({start}Y AS start, {mask}L AS bits)' for start, mask in ring.keys())})"
    )
    distinct = materialize_sized(fingerprints.distinct(), "distinct-fingerprints")
    n_tasks = max(
        get_shuffle_parallelism(fingerprints.sparkSession),
        distinct.n_rows * len(ring.keys()) // ENTRIES_PER_TASK,
    )
    keyed_df = distinct.frame.repartition(n_tasks, "fingerprint").select(
        "fingerprint", F.inline(keys)
    )
    entries_df = reduce(
        DataFrame.unionByName,
        _split_large_buckets(_assign_buckets(keyed_df, "start"), max_distance),
    )
    buckets_df = entries_df.groupBy("start", "bucket").agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidates_df = buckets_df.filter(F.size("members") > 1).select("start", "members")
    prepare_workers(fingerprints.sparkSession)
    return candidates_df.mapInArrow(
        partial(_build_spanning_forests, ring=ring), "left bigint, right bigint"
    )


def _assign_buckets(keyed_df: DataFrame, parent_col: str) -> DataFrame:
    bucket = F.xxhash64(
        parent_col, "bits", F.col("fingerprint").bitwiseAND(F.col("bits"))
    )
    return keyed_df.select("start", bucket.alias("bucket"), "fingerprint")


def _split_large_buckets(
    entries_df: DataFrame, max_distance: int
) -> Iterator[DataFrame]:
    """Iteratively split oversized buckets. Matching pairs agree on at least one of ``max_distance + 1`` disjoint masks."""
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        sizes_df = (
            entries_df.groupBy("bucket")
            .agg(F.count("*").alias("n_rows"), varying_bits)
            .filter(F.col("n_rows") > MAX_BUCKET)
        )
        oversized = materialize_sized(
            sizes_df.withColumn("shares", _split_mask("varying", max_distance + 1)),
            "crowded",
        )
        if not oversized.n_rows:
            yield entries_df
            return
        skewed_entries = SkewedRows(entries_df, "bucket", oversized.frame)
        yield skewed_entries.look_up(oversized, "left_anti")
        split_df = skewed_entries.look_up(oversized).withColumn(
            "bits", F.explode("shares")
        )
        entries_df = materialize(_assign_buckets(split_df, "bucket"), "split-buckets")


def _split_mask(mask_col: str, n_masks: int) -> Column:
    """Distribute the set bits of ``mask_col`` round-robin across an array of ``n_masks`` masks."""
    set_bits = f"filter(sequence(0, {BITS - 1}), bit -> getbit({mask_col}, bit) = 1)"
    assigned_bits = f"filter({set_bits}, (bit, turn) -> turn % {n_masks} = share)"
    submask = (
        f"aggregate({assigned_bits}, 0L, (bits, bit) -> bits | shiftleft(1L, bit))"
    )
    return F.expr(f"transform(sequence(0, {n_masks - 1}), share -> {submask})")


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], ring: Ring
) -> Iterator[pa.RecordBatch]:
    checks = ring.checks()
    for buckets in (chunk for batch in batches for chunk in slices(batch)):
        nodes, node_ids = np.unique(
            buckets["members"].flatten().to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        for left, right in _links(buckets, checks):
            _union_trees(roots, node_ids[left], node_ids[right])
        is_child = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"left": nodes[roots[is_child]], "right": nodes[is_child]}
        )


def _links(
    buckets: pa.RecordBatch, checks: list[tuple[np.ndarray, int]]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching member pairs within each bucket, vectorized over one index lag at a time."""
    members = buckets["members"].flatten().to_numpy()
    offsets = buckets["members"].offsets.to_numpy()
    bucket_ids = offsets_to_parent_indices(offsets)
    start_segments = buckets["start"].to_numpy()[bucket_ids]
    bucket_ends = (offsets[1:] - offsets[0])[bucket_ids]
    indices, lag = np.arange(len(members)), 1
    while len(indices := indices[indices + lag < bucket_ends[indices]]):
        left = indices
        for masks, budget in checks:
            diff_bits = (members[left] ^ members[left + lag]) & masks[
                start_segments[left]
            ]
            left = left[np.bitwise_count(diff_bits.view(np.uint64)) <= budget]
        yield left, left + lag
        lag += 1


def _union_trees(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Apply union-find to the edges in place, so ``roots`` maps each node to the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
