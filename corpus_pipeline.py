"""Turn raw documents into training tokens: filter toxic text, deduplicate, decontaminate, then encode.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Filter stages return a subset of the input rows and
preserve all columns, regardless of their names. Every stage treats null text as empty, never truncates
text, accepts null or duplicate ids, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from termloom.llm import queries
from termloom.llm.decontamination import drop_contaminated
from termloom.llm.exact_dedup import drop_exact_duplicates
from termloom.llm.simhash import drop_near_duplicates
from termloom.llm.toxicity import drop_toxic
from termloom.plans.stages import StageBuilder, run_stages
from termloom.session import build_session
from termloom.sources.filesystem import Location, PathLike, escape_glob
from termloom.sources.scratch import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity model trained on the labelled documents in ``sf_dir``.

    Null and empty texts are kept. Rows are scored independently, so duplicates are all kept or all dropped.
    """
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id.

    Null and empty texts form one group. Non-null ids take precedence, and identical rows collapse to one.
    """
    return drop_exact_duplicates(docs, **queries.EXACT_DEDUP_OPTIONS)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Clusters are connected components of texts whose 3-word-shingle SimHashes are within Hamming distance 3.
    Texts without words form one group. Non-null ids take precedence, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's 5-word shingles.

    Null texts, empty texts and texts under five words are kept. An empty benchmark drops nothing.
    Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's SentencePiece token ids, with digests of the ids and of the decoded text.

    Null or empty text yields no tokens, and duplicate rows are each encoded. Other columns are dropped.
    """
    return queries.encode_with_digests(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(
    spark: SparkSession, sf_dir: str, work_dir: PathLike | None = None
) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result as Parquet for the next stage to read.

    By default, results go to the shared scratch directory and last only as long as the application.
    Rerunning with the same ``work_dir`` resumes from the last completed stage, unless an input table has changed.
    """
    documents = spark.read.parquet(escape_glob(f"{sf_dir}/documents.parquet"))

    def make_builder(
        stage: Callable[[SparkSession, DataFrame, str], DataFrame],
    ) -> StageBuilder:
        return lambda completed: stage(
            spark, [documents, *completed.values()][-1], sf_dir
        )

    builders = {name: make_builder(stage) for name, stage in STAGES}
    tables = [
        documents,
        queries.table(spark, sf_dir, "labels"),
        queries.table(spark, sf_dir, "benchmark"),
    ]
    sources = {STAGES[0][0]: tables} if work_dir else None
    *_, last = run_stages(
        spark,
        work_dir or new_scratch_path(spark, "pipeline"),
        builders,
        sources=sources,
    ).values()
    return last.rows


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line and write the result as Parquet."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and encode a table of documents."
    )
    parser.add_argument(
        "folder",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output", help="where to write the encoded documents; it must not exist"
    )
    parser.add_argument(
        "--work-dir",
        metavar="FOLDER",
        help="keep each stage here, and reuse those that are finished",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("corpus pipeline")
    output = Location(spark, args.output).require_absent()
    run(spark, args.folder, args.work_dir).write.parquet(str(output))


if __name__ == "__main__":
    main()
