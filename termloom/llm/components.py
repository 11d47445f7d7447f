"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018).

Each pass labels every node with the minimum of itself and its neighbours under a random ordering,
then merges nodes that share a label. A dense cluster collapses in a few passes and a chain in
O(log n) passes. Neighbours are only ever aggregated, so high-degree nodes do not cause task skew.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import SizedFrame, SkewedRows, materialize_sized

# One pass only moves a star's centre to its minimum node; collapsing it takes a second pass with the same ordering.
PASSES_PER_SEED = 2
# The edge list shrinks with every pass, so the number of output files scales with the edge count.
EDGES_PER_FILE = 500_000


def connected_components(edges: DataFrame) -> SizedFrame:
    """Return ``(node, label)`` for the endpoints of ``(left, right)`` edges. Each component's label is a member id."""
    remaining = materialize_sized(_deduplicate_edges(edges), "links")
    label_mappings = [_min_neighbour_labels(remaining, seed=0)]
    while (remaining := _contract_edges(remaining, label_mappings[-1])).n_rows:
        label_mappings.append(
            _min_neighbour_labels(
                remaining, seed=len(label_mappings) // PASSES_PER_SEED
            )
        )
    return reduce(_compose_labels, reversed(label_mappings))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    return canonical.filter(F.col("left") != F.col("right")).distinct()


def _materialize_coalesced(df: DataFrame, edges: SizedFrame, name: str) -> SizedFrame:
    return materialize_sized(df.coalesce(edges.n_rows // EDGES_PER_FILE + 1), name)


def _min_neighbour_labels(edges: SizedFrame, seed: int) -> SizedFrame:
    """Return ``(node, label, n_rows)``, where ``n_rows`` is the node's degree."""

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    min_node = F.when(hash_node("left") <= hash_node("right"), F.col("left")).otherwise(
        F.col("right")
    )
    nodes = edges.frame.select(
        min_node.alias("first"), F.explode(F.array("left", "right")).alias("node")
    )
    labels = nodes.groupBy("node").agg(
        F.min_by("first", hash_node("first")).alias("label"),
        F.count("*").alias("n_rows"),
    )
    return _materialize_coalesced(labels, edges, "labels")


def _contract_edges(edges: SizedFrame, labels: SizedFrame) -> SizedFrame:
    contracted = edges.frame
    for endpoint in ("left", "right"):
        contracted = _relabel(
            contracted,
            endpoint,
            labels,
            labels.frame.withColumnRenamed("node", endpoint),
        )
    return _materialize_coalesced(_deduplicate_edges(contracted), edges, "links")


def _compose_labels(later: SizedFrame, earlier: SizedFrame) -> SizedFrame:
    """Compose two label mappings. Composing backwards from the last pass reads each table only once."""
    return materialize_sized(
        _relabel(earlier.frame.select("node", "label"), "label", later), "labels"
    )


def _relabel(
    df: DataFrame, column: str, labels: SizedFrame, key_counts: DataFrame | None = None
) -> DataFrame:
    mapping = labels.narrowed(
        labels.frame.select(
            F.col("node").alias(column), F.col("label").alias("new_name")
        )
    )
    joined = SkewedRows(df, column, key_counts).look_up(mapping, "left")
    return joined.withColumn(column, F.coalesce("new_name", column)).drop("new_name")
