"""Test the models against dense NumPy reference implementations and synthetic or held-out ground truth."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from termloom.learning.relevance import fit_logistic
from tests import brute_force
from tests.sample_data import BASE_TIMESTAMP, write_tables

SUBJECTS = "ABCDEFGH"


@pytest.fixture(scope="module")
def planted():
    """Generate a corpus with eight topics. Document names and topic-specific words start with the topic's letter."""
    rng = random.Random(11)

    def random_text(topic, n_words):
        return " ".join(
            f"{rng.choice([topic, topic, 'z'])}{rng.randrange(40)}"
            for _ in range(n_words)
        )

    files = [
        (f"{topic}{n}", None, BASE_TIMESTAMP, random_text(topic, 20))
        for topic in SUBJECTS
        for n in range(41)
    ]
    lines = [
        (topic, "input1", n, random_text(topic, 10))
        for topic in SUBJECTS
        for n in range(300)
    ]
    queries = [(topic, 1, f"{topic.lower()}1") for topic in SUBJECTS] + [
        ("none", 1, "unknown")
    ]
    return {"corpus_files": files, "text_lines": lines, "query_lines": queries}


@pytest.fixture(scope="module")
def planted_dir(planted, tmp_path_factory):
    return write_tables(planted, tmp_path_factory.mktemp("planted"))


def build_dense_index(tables):
    vectors = brute_force.corpus_index(tables)
    doc_ids = sorted(vectors)
    terms = sorted(set().union(*vectors.values()))
    return (
        doc_ids,
        terms,
        np.array(
            [[vectors[doc_id].get(term, 0.0) for term in terms] for doc_id in doc_ids]
        ),
    )


def compute_centroid_similarities(weights, assignments, labels):
    sums = np.array([weights[assignments == label].sum(axis=0) for label in labels])
    return (
        weights
        @ (sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-300)).T
    )


def compute_purity(assignments):
    topic_counts = defaultdict(Counter)
    for name, cluster in assignments.items():
        topic_counts[cluster][name[0]] += 1
    return sum(max(counts.values()) for counts in topic_counts.values()) / len(
        assignments
    )


def fit_gradient_descent(features, labels):
    features, coefficients = np.array(features, dtype=float), np.zeros(len(features[0]))
    learning_rate = 1 / (1 + np.linalg.norm(features, 2) ** 2 / 4)
    for _ in range(50_000):
        coefficients -= learning_rate * (
            features.T @ (1 / (1 + np.exp(-features @ coefficients)) - labels)
            + coefficients
        )
    return coefficients


def test_logistic_fit_is_finite_on_separable_or_empty_data(spark):
    training_df = spark.createDataFrame(
        [(30.0, True), (25.0, True), (0.0, False)], "x double, label boolean"
    ).coalesce(1)
    expected = fit_gradient_descent([(1, 30), (1, 25), (1, 0)], [1, 1, 0])
    assert fit_logistic(training_df, ["x"], "label") == pytest.approx(expected)
    assert fit_logistic(training_df.filter("x < 0"), ["x"], "label").tolist() == [0, 0]


def find_nearest_neighbors(query_vector, items, k):
    """Return the top ``k`` items by cosine similarity as ``(rank, item, cosine)``. Zero vectors never match."""
    similarities = {
        item: float(
            query_vector
            @ vector
            / np.linalg.norm(query_vector)
            / np.linalg.norm(vector)
        )
        for item, vector in items.items()
        if min(np.abs(query_vector).max(), np.abs(vector).max()) > 1e-12
    }
    top_items = sorted(
        similarities, key=lambda item: (-round(similarities[item], 6), item)
    )[:k]
    return [(rank, item, similarities[item]) for rank, item in enumerate(top_items, 1)]
