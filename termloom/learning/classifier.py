"""A nearest-centroid topic classifier (Rocchio, 1971) on the TF-IDF index."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.arrays import vector_of
from termloom.functions.scores import safe_divide
from termloom.learning.clustering import COSINE_STEPS
from termloom.operators.blocks import Parts, RowBlocks
from termloom.operators.joins import materialize_sized, skew_join
from termloom.operators.matrix import SparseMatrix
from termloom.operators.ranking import with_rank
from termloom.sources.scratch import materialize

# Number of topics scored against the documents in each pass.
TOPICS_PER_PASS = 32


def train_centroids(index: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each topic's L2-normalized mean document vector as ``(topic, term, centroid_weight)``.

    ``labels`` contains ``(doc_id, topic)``. The model is sparse, so it supports any number of topics.
    """
    sums = (
        skew_join(index, labels, "doc_id")
        .groupBy("topic", "term")
        .agg(F.sum("weight").alias("total"))
    )
    sums = materialize(sums, "topic-sums")
    norms = sums.groupBy("topic").agg(
        F.sqrt(F.sum(F.col("total") * F.col("total"))).alias("length")
    )
    normalized = safe_divide(F.col("total"), F.col("length"))
    return skew_join(sums, norms, "topic").select(
        "topic", "term", normalized.alias("centroid_weight")
    )


def predict_topics(index: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return ``(doc_id, topic)`` with each document's most similar topic by cosine similarity.

    Documents with no positive similarity are omitted. The index should be materialized. Similarities
    are compared within each document's block, and only the best match is emitted.
    """
    matrix = SparseMatrix.of(index, "doc_id", "term", "weight")
    topics = materialize_sized(
        with_rank(centroids.select("topic").distinct(), ["topic"]), "topics"
    )
    ranked = skew_join(centroids, topics, "topic")
    term_ids = matrix.columns.table.narrowed(matrix.columns.frame.select("term", "id"))
    with matrix.in_blocks() as blocks:
        best = blocks.row_ids.mapValues(lambda ids: np.zeros((len(ids), 2)))
        for start in range(1, topics.n_rows + 1, TOPICS_PER_PASS):
            n_topics = min(TOPICS_PER_PASS, topics.n_rows + 1 - start)
            weights = vector_of(
                f"sum(if(rank = {start} + {{i}}, centroid_weight, 0D))", n_topics
            ).alias("vector")
            by_term = (
                ranked.filter(F.col("rank").between(start, start + n_topics - 1))
                .groupBy("term")
                .agg(weights)
            )
            vectors = blocks.from_table(
                blocks.column_ids, by_term.join(term_ids.hinted, "term"), n_topics
            )
            best = _update_best_topics(blocks, best, blocks.times(vectors), start)
        predictions = blocks.to_table(blocks.row_ids, best).selectExpr(
            "id", "bigint(vector[1]) AS rank"
        )
        predictions = materialize(matrix.rows.decode(predictions), "predictions")
    return skew_join(predictions, topics, "rank").select("doc_id", "topic")


def classify_documents(
    docs: DataFrame, index: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train on ``(doc_id, topic)`` labels and add ``predicted_topic`` to every row of ``docs``.

    Documents that match no topic default to the first topic in sort order, or null if there are no labels.
    """
    predictions = predict_topics(index, train_centroids(index, labels))
    topic = F.coalesce("topic", labels.agg(F.min("topic")).scalar())
    return docs.join(predictions, "doc_id", "left").select(
        *docs.columns, topic.alias("predicted_topic")
    )


def _update_best_topics(
    blocks: RowBlocks, best: Parts, cosines: Parts, first_rank: int
) -> Parts:
    """Update each document's best ``(quantized cosine, topic rank)`` from a topic batch. Ties keep the lower rank."""

    def select_best(current_best, batch_cosines):
        quantized = np.rint(batch_cosines * COSINE_STEPS)
        batch_best = np.column_stack(
            [quantized.max(axis=1), quantized.argmax(axis=1) + first_rank]
        )
        return np.where(
            batch_best[:, :1] > current_best[:, :1], batch_best, current_best
        )

    return blocks.advance(blocks.combine(select_best, best, cosines))
