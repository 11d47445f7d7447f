"""Exact deduplication: group by a 128-bit hash of the content, then compare the bytes within each group.

Grouping moves only hashes and ids. Texts are compared only where a hash is shared, and a task
folds its equal texts into one before they are shuffled, so a huge group of copies costs little.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.llm.keepers import (
    KeepStrategy,
    drop_marked_duplicates,
    select_survivors,
    row_key,
    materialize_with_serial,
    with_survivors,
)
from termloom.llm.sieves import bloom_filtered_lookup
from termloom.operators.joins import SizedFrame, SkewedRows, materialize_sized
from termloom.sources.scratch import materialize

HASH_BYTES = 16

Normalizer = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``(doc_id, text)``.

    Texts are equal if ``normalize`` makes the same bytes of them; ``text_sha256`` is the hex digest
    of those bytes. Null and empty texts form one group, and a text of any length is compared whole.
    Exactly one row of a group is ``kept``: that with the smallest or largest id, where a null id
    comes last and a repeated row counts each time. No rows give no rows. Other columns are ignored.
    """
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    return _mark_duplicates(docs, normalize, keep).select(
        "doc_id", "keep_id", "group_size", "kept", digest
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer | None = None,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """The rows that ``find_exact_copies`` keeps, with all their columns unchanged."""
    return drop_marked_duplicates(docs, _mark_duplicates(docs, normalize, keep))


def _mark_duplicates(
    docs: DataFrame, normalize: Normalizer | None, keep: KeepStrategy
) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    contents = docs.select(
        row_key(),
        (normalize(text) if normalize else text).cast("binary").alias("content"),
    )
    # A join key that is known not to be null spares the plan a filter that would hash every text again.
    contents = contents.withColumn(
        "digest", F.coalesce(F.unhex(F.sha2("content", 256)), F.lit(b""))
    )
    contents = contents.withColumn("hash", F.substring("digest", 1, HASH_BYTES))

    rows = materialize_with_serial(contents.drop("content"), "content-hashes")
    by = ["hash"]
    groups = select_survivors(rows, by, keep)
    variants = (
        _filter_by_hash(contents, groups)
        .groupBy("hash", "content")
        .agg(F.count("*").alias("n_rows"))
    )
    collided = variants.groupBy("hash").agg(
        F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_variants")
    )
    collided = materialize_sized(collided.filter("n_variants > 1"), "collisions")
    if collided.n_rows:
        rows = _resolve_hash_collisions(rows, _filter_by_hash(contents, collided))
        by = ["hash", "variant"]
        groups = select_survivors(rows, by, keep)
    return with_survivors(rows, by, groups)


def _filter_by_hash(contents: DataFrame, groups: SizedFrame) -> DataFrame:
    return bloom_filtered_lookup(contents, ["hash"], groups, "left_semi", groups.frame)


def _resolve_hash_collisions(rows: DataFrame, colliding: DataFrame) -> DataFrame:
    """Add ``variant``, which numbers the different contents that share a hash and is -1 elsewhere."""
    colliding = materialize(
        colliding.select("row_key", "content").distinct(), "colliding-rows"
    )
    variants = materialize_with_serial(
        colliding.select("content").distinct(), "variants"
    )
    numbered = (
        SkewedRows(colliding, "content")
        .look_up(variants)
        .select("row_key", F.col("serial").alias("variant"))
    )
    told_apart = (
        SkewedRows(rows, "row_key").look_up(numbered, "left").fillna(-1, ["variant"])
    )
    return materialize(told_apart, "content-variants")
