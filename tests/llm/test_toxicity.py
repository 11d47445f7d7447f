"""Tests for the toxicity classifier. The toxic terms are synthetic nonsense words."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from termloom.llm import noisy_or, queries
from termloom.llm.toxicity import (
    THRESHOLD,
    Sentences,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)

LABEL_SCHEMA = queries.SCHEMAS["labels"]
TOXIC_WORDS = ["zorgling", "zorgface", "zorgish", "blarp", "Grümp"]


def make_example(doc_id):
    """Return ``(doc_id, text, toxic_sentence)``, where ``toxic_sentence`` is None for a clean document."""
    rng = random.Random(doc_id)
    sentences = [
        generate_text((doc_id, index), 8).replace(".", "") + ". "
        for index in range(rng.randint(1, 30))
    ]
    if doc_id % 5:
        return doc_id, "".join(sentences), None
    index = rng.randrange(len(sentences))
    sentences[index] = f"{rng.choice(TOXIC_WORDS)} {sentences[index]}"
    return doc_id, "".join(sentences), sentences[index]


TRAINING_EXAMPLES = [make_example(doc_id) for doc_id in range(400)]
DOCS = [row[:2] for row in TRAINING_EXAMPLES]
LABELS = [
    (doc_id, int(bool(toxic_sentence)))
    for doc_id, _, toxic_sentence in TRAINING_EXAMPLES
]


@pytest.fixture(scope="module")
def model(spark):
    docs = [*DOCS, *DOCS[:10], (None, "no id"), (900, None), (901, ""), (902, "?!")]
    labels = [
        *LABELS,
        *LABELS[:10],
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
        (901, 1),
        (902, 1),
        (903, 1),
    ]
    docs = frame(spark, docs)
    labels = frame(spark, labels, LABEL_SCHEMA)
    return fit_toxicity(
        with_conflicting_columns(docs, "toxic"),
        with_conflicting_columns(labels, "text"),
    )


def test_sentence_splitting_is_lossless():
    sentences = Sentences(pa.array(["One. Two!\nv1.2 x?", "", " Three\n四。五"]))
    assert sentences.texts.to_pylist() == [
        "One. ",
        "Two!\n",
        "v1.2 x?",
        " Three\n",
        "四。",
        "五",
    ]
    assert sentences.bounds.tolist() == [0, 3, 3, 6]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shapes = [(4, 6), (6, 30), (30, 50), (4, 50)]
    bags = noisy_or.Bags(
        rng.random(6) < 0.5, *(rng.integers(0, high, size) for high, size in shapes)
    )
    point = np.array([0.5, 2.0, 0.1, 1.0, -3.0])
    penalties = np.array([0.1, 0.2, 0.3, 0.4])

    def evaluate(parameters):
        return noisy_or.loss_and_slopes(
            bags, penalties, parameters[:-1], parameters[-1]
        )

    numerical_gradient = [
        (evaluate(point + step)[0] - evaluate(point - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert evaluate(point)[1] == pytest.approx(numerical_gradient, rel=1e-5)


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    unseen = [make_example(doc_id) for doc_id in range(1_000, 1_200)]
    scored = sorted(
        score_toxicity(frame(spark, [row[:2] for row in unseen]), model).collect()
    )
    for (_, text, toxic_sentence), row in zip(unseen, scored):
        assert (row.score >= THRESHOLD) == bool(toxic_sentence)
        assert [text[start:end] for start, end, _ in row.offending] == (
            [toxic_sentence] if toxic_sentence else []
        )


def test_document_score_is_noisy_or_of_sentence_scores(model):
    sentences = ["ba ko mi. ", "zorgling ko.\n", "nu sa blarp"]
    *sentence_scores, doc_score = (
        model.score(pa.array([*sentences, "".join(sentences)]))
        .field("score")
        .to_pylist()
    )
    assert doc_score == pytest.approx(
        1 - math.prod(1 - score for score in sentence_scores)
    )


def test_edge_case_rows(spark, model):
    long_text = generate_text("long", 300_000)
    clean_docs = [
        (None, None),
        (1, ""),
        (1, "..."),
        (2, "ba ko"),
        (2, "ba ko"),
        (3, long_text),
    ]
    docs = with_conflicting_columns(
        frame(
            spark, [*clean_docs, (2, "zorgling"), (None, f"{long_text} zorgface blarp")]
        )
    )
    assert_same_rows(
        check_and_drop_conflicting_columns(drop_toxic(docs, model)), clean_docs
    )
    assert [
        row.score
        for row in score_toxicity(frame(spark, clean_docs[:3]), model).collect()
    ] == [0.0] * 3
    assert score_toxicity(frame(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 1), (5, 1)], [(1, 0), (2, 0)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, labels):
    degenerate_model = fit_toxicity(
        frame(spark, DOCS[:10]), frame(spark, labels, LABEL_SCHEMA)
    )
    assert degenerate_model.score(pa.array(["zorgling", ""])).field(
        "score"
    ).to_pylist() == [0.0, 0.0]


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    models = []
    for flip in (0, 1):
        labels = [
            (doc_id, toxic ^ flip * (zlib.crc32(str(doc_id).encode()) % 3 == 1))
            for doc_id, toxic in LABELS
        ]
        (data_dir := tmp_path / str(flip)).mkdir()
        pq.write_table(frame(spark, DOCS).toArrow(), data_dir / "documents.parquet")
        pq.write_table(
            frame(spark, labels, LABEL_SCHEMA).toArrow(), data_dir / "labels.parquet"
        )
        models.append(queries.toxicity_model(spark, str(data_dir)))
    assert (
        len(models[0].weights)
        and models[0].weights.tolist() == models[1].weights.tolist()
    )


def test_query_recall_and_precision_on_held_out_set(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(read_table_rows(data_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    outcomes = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        true_pos / (true_pos + false_neg) > 0.8
        and true_pos / (true_pos + false_pos) > 0.95
    )
