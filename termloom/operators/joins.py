"""Skew-aware joins for data in which a few hot keys account for most of the rows.

Term frequencies are heavily skewed, and a single document, collection or query can also be a hot key.
A table is only broadcast once its size is known to be within ``spark.termloom.broadcastBytes``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from termloom.session import get_shuffle_parallelism, get_min_heap_bytes
from termloom.sources.scratch import materialize, materialize_with_metrics

BROADCAST_CONFIG_KEY = "spark.termloom.broadcastBytes"
MAX_DEFAULT_BROADCAST_BYTES = 256 << 20
HEAP_TO_BROADCAST_RATIO = 32
# Per-row hash table overhead, excluding the row's values.
HASH_ENTRY_BYTES = 32
# Broadcast budget reserved for the right-side rows of each hot key.
BYTES_PER_HOT_KEY = 1_024
# Tiles are hash-partitioned, so the hottest keys need several tiles per partition to balance the load.
TILES_PER_PARTITION = 16
MAX_PUSHDOWN_KEYS = 500
# Resolution of the log-scale buckets that rank keys by row count. There are at most about 1,000 buckets.
LEVELS_PER_DOUBLING = 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table in bytes. Defaults to a small fraction of the smallest heap."""
    configured = spark.conf.get(BROADCAST_CONFIG_KEY, None)
    if configured is not None:
        return int(configured)
    return min(
        MAX_DEFAULT_BROADCAST_BYTES,
        get_min_heap_bytes(spark) // HEAP_TO_BROADCAST_RATIO,
    )


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with upper bounds on its row count and its size as an in-memory hash table."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def fits(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.n_bytes <= broadcast_limit(self.frame.sparkSession)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a join hint for non-skewed keys: broadcast if it fits, otherwise sort-merge."""
        return F.broadcast(self.frame) if self.fits else self.frame.hint("merge")

    def narrowed(self, df: DataFrame) -> SizedFrame:
        """Reuse these size bounds for a filtered, renamed or deduplicated version of the DataFrame."""
        return SizedFrame(df, self.n_rows, self.n_bytes)


def estimate_size(df: DataFrame) -> SizedFrame:
    """Estimate the size of a DataFrame that is cheap to rescan, such as a stored table."""
    n_rows, n_bytes = df.agg(F.count("*"), _total_bytes(df.schema)).first()
    return SizedFrame(df, n_rows, n_bytes)


def materialize_sized(df: DataFrame | SizedFrame, label: str) -> SizedFrame:
    """Materialize a DataFrame and estimate its size in the same pass. A ``SizedFrame`` is returned unchanged."""
    if isinstance(df, SizedFrame):
        return df
    materialized, metrics = materialize_with_metrics(
        df, label, n_rows=F.count("*"), n_bytes=_total_bytes(df.schema)
    )
    return SizedFrame(materialized, **metrics)


class SkewedRows:
    """The large, left side of a join in which either side may be skewed on the join key.

    The right side is broadcast if it fits. Otherwise, only its rows for the left side's hot keys are
    broadcast, so those keys (most of the rows when joining on terms) are joined without a shuffle.
    The remaining rows are shuffled, and any key that would still overload a task is salted into tiles.

    Pass ``key_counts`` (the join key columns and ``n_rows``) to skip counting if the counts are already known.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: str | Sequence[str],
        key_counts: DataFrame | None = None,
    ):
        self._rows = rows
        self._on = [on] if isinstance(on, str) else list(on)
        self._known_counts = key_counts

    def join(self, right: DataFrame | SizedFrame, how: str = "inner") -> DataFrame:
        """Join with ``right``. Supports ``inner``, ``left``, ``left_semi`` and ``left_anti`` joins."""
        right = materialize_sized(right, "partner")
        if how in ("left_semi", "left_anti") and not right.fits:
            return self.look_up(right.frame.select(self._on).distinct(), how)
        return self._join(right, how, one_per_key=False)

    def look_up(self, right: DataFrame | SizedFrame, how: str = "inner") -> DataFrame:
        """Like ``join``, for a right side with at most one row per key, so its keys need not be counted."""
        return self._join(materialize_sized(right, "partner"), how, one_per_key=True)

    def _join(self, right: SizedFrame, how: str, one_per_key: bool) -> DataFrame:
        if right.fits:
            return self._rows.join(right.hinted, self._on, how)
        broadcast_joined = None
        rows, counts, right_rows = self._rows, self._counts, right.frame
        if self._busy_hashes is not None:
            hot_right = materialize_sized(
                self._by_busy_key(right_rows, "left_semi"), "busy-partners"
            )
            if not hot_right.fits:
                return _tiled_join(rows, counts, right_rows, self._on, how)
            broadcast_joined = self._by_busy_key(rows, "left_semi").join(
                hot_right.hinted, self._on, how
            )
            rows, counts, right_rows = (
                self._by_busy_key(df, "left_anti") for df in (rows, counts, right_rows)
            )
        if one_per_key:
            shuffle_joined = rows.join(right_rows.hint("merge"), self._on, how)
        else:
            shuffle_joined = _tiled_join(rows, counts, right_rows, self._on, how)
        return (
            shuffle_joined
            if broadcast_joined is None
            else broadcast_joined.unionByName(shuffle_joined)
        )

    @cached_property
    def _counts(self) -> DataFrame:
        if self._known_counts is not None:
            return self._known_counts.select(*self._on, "n_rows")
        return materialize(
            self._rows.groupBy(*self._on).agg(F.count("*").alias("n_rows")),
            "key-counts",
        )

    @cached_property
    def _busy_hashes(self) -> DataFrame | None:
        """Hashes of the hottest keys, capped so they can be broadcast, or None if there are no hot keys."""
        threshold = _hot_key_threshold(self._rows.sparkSession)
        hot_keys = self._counts.filter(F.col("n_rows") > threshold)
        hot_keys = hot_keys.select(
            self._key_hash(hot_keys).alias("_busy_hash"), "n_rows"
        )
        top_keys = materialize_sized(
            hot_keys.orderBy(F.desc("n_rows")).limit(threshold).select("_busy_hash"),
            "busy-keys",
        )
        return top_keys.frame if top_keys.n_rows else None

    def _by_busy_key(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self._busy_hashes),
            self._key_hash(df) == F.col("_busy_hash"),
            how,
        )

    def _key_hash(self, df: DataFrame) -> Column:
        """Hash the join key using the left side's types, since equal numbers of different widths hash differently."""
        left_types = dict(self._rows.dtypes)
        df_types = dict(df.dtypes)
        return F.xxhash64(
            *(
                (
                    key
                    if df_types[key] == left_types[key]
                    else F.col(key).try_cast(left_types[key])
                )
                for key in self._on
            )
        )


def skew_join(
    rows: DataFrame,
    right: DataFrame | SizedFrame,
    on: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform a single skew-aware join. See ``SkewedRows``."""
    return SkewedRows(rows, on).join(right, how)


def join_summary(
    rows: DataFrame, summary: SizedFrame, on: Sequence[str], count_col: str
) -> DataFrame:
    """Inner join with a materialized summary that has one row per key and the key's row count in ``count_col``.

    The hottest keys are broadcast up to the broadcast limit, so only rows with less frequent keys are shuffled.
    """
    on = list(on)
    if summary.fits:
        return rows.join(summary.hinted, on)
    summary_df = summary.frame
    bucket = F.floor(F.log2(F.greatest(count_col, F.lit(1))) * LEVELS_PER_DOUBLING)
    bucket_sizes = sorted(
        summary_df.groupBy(bucket).agg(_total_bytes(summary_df.schema)).collect()
    )
    remaining_bytes = broadcast_limit(rows.sparkSession)
    while bucket_sizes and bucket_sizes[-1][1] <= remaining_bytes:
        remaining_bytes -= bucket_sizes.pop()[1]
    is_hot = bucket > (bucket_sizes[-1][0] if bucket_sizes else -1)
    hot_df = F.broadcast(summary_df.filter(is_hot))
    cold_df = summary_df.filter(~is_hot).hint("merge")
    return rows.join(hot_df, on).unionByName(
        rows.join(hot_df, on, "left_anti").join(cold_df, on)
    )


def prune_scan(table: DataFrame, lookup_keys: SizedFrame, key: str) -> DataFrame:
    """Pre-filter a stored table before an inner or semi join with ``lookup_keys`` on ``key``.

    A join scans the whole table, so a small key set is also pushed down as an ``IN`` filter that lets
    Parquet skip row groups with no matching keys. For a large key set, the table is returned unchanged.
    """
    if lookup_keys.n_rows > MAX_PUSHDOWN_KEYS or not lookup_keys.fits:
        return table
    return table.filter(
        F.col(key).isin({row[0] for row in lookup_keys.frame.select(key).collect()})
    )


def _hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is hot, which also caps the number of hot keys. At most 262,144 by default."""
    return max(1, broadcast_limit(spark) // BYTES_PER_HOT_KEY)


def _tiled_join(
    rows: DataFrame, counts: DataFrame, right: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Shuffle join that salts each hot key across a grid of tiles (Okcan and Riedewald, 2011).

    Each left row is assigned to one row (``_line``) of its key's grid and each right row to one column, so
    every pair is joined in exactly one tile. Other keys use a single tile and are not replicated.
    """
    right = right.filter(reduce(and_, (F.col(key).isNotNull() for key in on)))
    grids = materialize_sized(_plan_tile_grids(counts, right, on), "grids")
    if not grids.n_rows:
        return rows.join(right.hint("merge"), on, how)
    salted_left = _assign_tiles(rows, grids, on, dealt="_line", copied="_column")
    salted_right = _assign_tiles(
        right, grids, on, dealt="_column", copied="_line"
    ).drop("_grid")
    joined = salted_left.join(
        salted_right.withColumn("_met", F.lit(True)).hint("merge"),
        [*on, "_line", "_column"],
        how,
    )
    if how == "left":
        # A key with multiple grid columns always has right-side rows, so drop replicas with no match in their tile.
        joined = joined.filter("_met OR _grid._columns = 1")
    return joined.drop("_line", "_column", "_grid", "_met")


def _plan_tile_grids(counts: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
    """Return ``(_heavy_key, _grid)`` for the keys with the most join pairs. Near-square tiles minimize replication."""
    spark = counts.sparkSession
    threshold = _hot_key_threshold(spark)
    right_counts = right.groupBy(*on).agg(F.count("*").alias("n_partners"))
    # A key present on only one side produces no pairs, but its rows are still shuffled and sorted.
    key_counts = counts.join(right_counts, on, "full").fillna(
        1, ["n_rows", "n_partners"]
    )
    n_left = F.col("n_rows").cast("double")
    n_right = F.col("n_partners")
    n_pairs = n_left * n_right
    n_tiles = F.least(
        F.ceil(n_pairs / threshold),
        F.lit(get_shuffle_parallelism(spark) * TILES_PER_PARTITION),
    )
    n_grid_rows = F.least(F.ceil(F.sqrt(n_tiles * n_left / n_right)), n_tiles)
    n_grid_cols = F.least(F.ceil(n_tiles / n_grid_rows), n_right)
    grid = F.struct(n_grid_rows.alias("_lines"), n_grid_cols.alias("_columns"))
    hot_keys = (
        key_counts.filter(n_pairs > threshold).orderBy(n_pairs.desc()).limit(threshold)
    )
    return hot_keys.select(F.struct(*on).alias("_heavy_key"), grid.alias("_grid"))


def _assign_tiles(
    df: DataFrame, grids: SizedFrame, on: list[str], dealt: str, copied: str
) -> DataFrame:
    """Add each row's ``_grid``, salt the row along the ``dealt`` axis and replicate it along the ``copied`` axis."""
    join_condition = [F.col(key).eqNullSafe(F.col("_heavy_key")[key]) for key in on]
    single_tile = F.expr("named_struct('_lines', 1L, '_columns', 1L)")
    with_grid = df.join(grids.hinted, join_condition, "left").withColumn(
        "_grid", F.coalesce("_grid", single_tile)
    )
    # The salt must be deterministic across task retries, and floating-point sums can vary slightly between runs.
    stable_cols = [
        name
        for name, dtype in df.dtypes
        if not any(part in dtype for part in ("double", "float", "map<"))
    ]
    salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *stable_cols), F.col(f"_grid.{dealt}s")
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col(f"_grid.{copied}s") - 1))
    return (
        with_grid.drop("_heavy_key")
        .withColumn(dealt, salt)
        .withColumn(copied, all_salts)
    )


def _total_bytes(schema: StructType) -> Column:
    row_bytes = " + ".join(
        _value_bytes(f"`{field.name}`", field.dataType) for field in schema
    )
    return F.expr(f"coalesce(sum({HASH_ENTRY_BYTES}L + {row_bytes}), 0)")


def _value_bytes(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return "16L + " + " + ".join(
            _value_bytes(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        item_bytes = _value_bytes("item", data_type.elementType)
        return f"24L + coalesce(aggregate({expr}, 0L, (total, item) -> total + {item_bytes}), 0)"
    return "8L"
