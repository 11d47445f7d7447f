"""Common-words job: find the terms shared by two inputs and their counts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators.overlap import common_terms, count_terms_by_side, shared_terms
from termloom.operators.ranking import most_common_order
from termloom.operators.tokens import tokenize, word_count
from termloom.operators.word_lists import WordList
from termloom.plans.arguments import load_lines, load_word_list, validate_arguments
from termloom.plans.stages import Stage, run_stages
from termloom.sources.filesystem import PathLike
from termloom.sources.pinning import record_or_validate_settings
from termloom.sources.ranked_files import write_ranked_tsv
from termloom.sources.rankings import Ranking, sort_into_partitions
from termloom.sources.scratch import new_scratch_path


def common_words(
    left: DataFrame, right: DataFrame, stopwords: WordList | None = None
) -> DataFrame:
    """Return ``(term, common_count)`` by descending count. The plan is lazy and persists nothing."""
    tagged_lines = left.select("text", F.lit(True).alias("is_left")).union(
        right.select("text", F.lit(False))
    )
    common = shared_terms(
        count_terms_by_side(tokenize(tagged_lines, "strip", stopwords))
    )
    return common.select("term", "common_count").orderBy(most_common_order())


def run_common_words(
    spark: SparkSession,
    left: DataFrame | PathLike,
    right: DataFrame | PathLike,
    stopwords: WordList | PathLike,
    output: PathLike,
    *,
    work_dir: PathLike | None = None,
    stop_after: str | None = None,
    single_file: bool = True,
    input_id: str | None = None,
) -> dict[str, Stage]:
    """Write the common words of two inputs to ``output`` as ``count<TAB>term`` lines.

    The stages ``count_input1``, ``count_input2``, ``common`` and ``sorted`` are checkpointed and returned.
    Rerunning with the same ``work_dir`` resumes a run that failed or ended early at ``stop_after``,
    provided its inputs are unchanged. Inputs that are not file-backed need an ``input_id`` to resume.
    """
    validate_arguments(spark, output, left=left, right=right, stopwords=stopwords)
    stage_inputs = {"count_input1": left, "count_input2": right} if work_dir else {}
    sources = {
        stage: [source] if isinstance(source, DataFrame) else source
        for stage, source in stage_inputs.items()
    }
    left, right, stopwords = (
        load_lines(spark, left),
        load_lines(spark, right),
        load_word_list(spark, stopwords),
    )
    work_dir = work_dir or new_scratch_path(spark, "stages")
    record_or_validate_settings(spark, work_dir, stopwords=stopwords)
    builders = {
        "count_input1": lambda _: word_count(tokenize(left, "strip", stopwords)),
        "count_input2": lambda _: word_count(tokenize(right, "strip", stopwords)),
        "common": lambda upstream: common_terms(
            upstream["count_input1"], upstream["count_input2"]
        ),
        "sorted": lambda upstream: sort_into_partitions(
            upstream["common"], most_common_order()
        ),
    }
    stages = run_stages(spark, work_dir, builders, stop_after, sources, input_id)
    if "sorted" not in stages:
        return stages
    ranking = Ranking(stages["sorted"].rows)
    if stop_after is None:
        write_ranked_tsv(ranking, output, "common_count", "term", single_file)
    return stages | {"sorted": replace(stages["sorted"], rows=ranking.rows)}
