"""Bloom filter joins of full documents to a lookup table, which avoid shuffling most unmatched documents."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import SizedFrame, SkewedRows, broadcast_limit
from termloom.sources.scratch import materialize

# Gives a false positive rate of about 1 in 16. False positives are shuffled even though they have no match.
BITS_PER_KEY = 16
# The size of Spark's built-in bitmaps in bits, and the size in bytes of one as a broadcast table row.
BLOCK_BITS, BLOCK_ROW_BYTES = 32_768, 4_160


def bloom_filtered_lookup(
    df: DataFrame,
    on: Sequence[str],
    lookup: SizedFrame,
    how: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run ``SkewedRows.look_up`` with a Bloom filter, for large rows. Join key types must match on both sides.

    If ``lookup`` is too large to broadcast, a bitmap with one bit set per key is broadcast instead,
    sized to fit the broadcast limit. A row whose bit is not set has no match and is not shuffled.
    A saturated bitmap only lets more false positives through to the join.
    """
    if lookup.fits:
        return SkewedRows(df, on).look_up(lookup, how)
    flagged = _with_bloom_filter_flag(df, on, lookup)
    candidates, unmatched = (
        flagged.filter(F.col("_suspected") == flag).drop("_suspected")
        for flag in (True, False)
    )
    joined = SkewedRows(candidates, on, key_counts).look_up(lookup, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how in ("left", "left_anti")
        else joined
    )


def _with_bloom_filter_flag(
    df: DataFrame, on: Sequence[str], lookup: SizedFrame
) -> DataFrame:
    max_blocks = broadcast_limit(df.sparkSession) // BLOCK_ROW_BYTES
    n_blocks = max(
        1, min(math.ceil(lookup.n_rows * BITS_PER_KEY / BLOCK_BITS), max_blocks)
    )
    bit_index = F.pmod(F.xxhash64(*on), F.lit(n_blocks * BLOCK_BITS))
    block_index = F.expr(f"_slot div {BLOCK_BITS}")

    by_block = lookup.frame.select(bit_index.alias("_slot")).groupBy(
        block_index.alias("_block")
    )
    bloom_filter = materialize(
        by_block.agg(
            F.bitmap_construct_agg(F.col("_slot") % BLOCK_BITS).alias("_bits")
        ),
        "sieve",
    )
    with_bitmap = df.withColumn("_slot", bit_index).join(
        F.broadcast(bloom_filter), block_index == F.col("_block"), "left"
    )
    byte_sql = f"int(conv(hex(substring(_bits, int(_slot % {BLOCK_BITS} div 8) + 1, 1)), 16, 10))"
    is_set = F.expr(f"getbit({byte_sql}, int(_slot % 8)) <=> 1")
    return with_bitmap.withColumn("_suspected", is_set).drop("_slot", "_block", "_bits")
