import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from termloom.llm.queries import SCHEMAS
from termloom.sources.scratch import materialize
from tests.comparing import assert_same_rows
from tests.llm.samples import (
    frame,
    generate_text,
    with_conflicting_columns,
    check_and_drop_conflicting_columns,
)
from tests.llm.test_toxicity import DOCS, LABELS
from tests.test_lost_executors import simulate_executor_loss

ITEM = generate_text("item", 30)
ORIGINAL = generate_text("original", 100_000)
CLEAN_DOCS = [
    (1_001, "Copied ko"),
    (1_002, ORIGINAL),
    (1_005, ""),
    (None, generate_text("no id", 50)),
    (1_006, generate_text("twice", 50)),
]
# Documents each filter stage (all but the last stage) must drop, in stage order. The toxic words are synthetic.
DOCS_TO_DROP = [
    [(2_000, f"{generate_text('rude', 500)} zorgling blarp."), (1_001, "zorgface")],
    [(1_000, "COPIED KO"), (1_004, None), (1_006, generate_text("twice", 50))],
    [(1_003, f"{ORIGINAL} ba"), (2_001, " \n")],
    [(2_002, f"{generate_text('before', 900)} {ITEM} {generate_text('after', 900)}")],
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("pipeline")
    tables = {
        "documents": DOCS + CLEAN_DOCS + sum(DOCS_TO_DROP, []),
        "labels": LABELS,
        "benchmark": [(0, ITEM)],
    }
    for name, rows in tables.items():
        pq.write_table(
            frame(spark, rows, SCHEMAS[name]).toArrow(), path / f"{name}.parquet"
        )
    return str(path)


def test_each_stage_drops_only_expected_docs_despite_executor_loss(
    spark, folder, library_model
):
    docs = with_conflicting_columns(
        frame(spark, CLEAN_DOCS + sum(DOCS_TO_DROP, [])), "token_ids"
    )
    *filters, (_, encode) = corpus_pipeline.STAGES
    for n_completed, (name, stage) in enumerate(filters, 1):
        filtered_df = stage(spark, docs, folder)
        simulate_executor_loss(spark)
        docs = materialize(filtered_df, name)
        assert_same_rows(
            check_and_drop_conflicting_columns(docs, "token_ids"),
            CLEAN_DOCS + sum(DOCS_TO_DROP[n_completed:], []),
        )
    encoded = encode(spark, docs, folder).select("doc_id", "token_ids")
    assert_same_rows(
        encoded, [(doc_id, library_model.encode(text)) for doc_id, text in CLEAN_DOCS]
    )


def test_pipeline_resumes_after_stage_failure(spark, folder, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("power cut")

    stages = corpus_pipeline.STAGES
    argv = [folder, str(tmp_path / "tokens"), "--work-dir", str(tmp_path / "work")]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail)])
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, fail) for name, _ in stages[:2]] + stages[2:]
    )
    corpus_pipeline.main(argv)
    expected_ids = [doc_id for doc_id, toxic in LABELS if not toxic] + [
        doc_id for doc_id, _ in CLEAN_DOCS
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tokens")).select("doc_id"), zip(expected_ids)
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input(spark, folder, stage):
    assert stage(spark, frame(spark, []), folder).collect() == []
