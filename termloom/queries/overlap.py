"""Queries for word overlap between inputs, text pairs and collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.operators import overlap, ranking
from termloom.operators.tokens import tokenize, word_count
from termloom.plans.common_words import run_common_words
from termloom.plans.stages import build_stage_report
from termloom.queries import sql_parts as sql
from termloom.queries.inputs import (
    LEFT_FOLDER,
    RIGHT_FOLDER,
    Inputs,
    resolve_output_path,
    format_report,
)
from termloom.sources import ranked_files
from termloom.sources.filesystem import PathLike
from termloom.sources.rankings import Ranking
from termloom.sources.scratch import new_scratch_path

RANKED_COMMON_WORDS_SQL = (
    f"SELECT * FROM {sql.with_rank(sql.COMMON_WORDS, 'common_count DESC, term')}"
)


def common_words(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Rank the words common to both inputs, write the ranking to a file, and return it."""
    data = Inputs(spark, data_dir)
    stages = run_common_words(
        spark,
        *_load_input_pair(data),
        data.stopwords,
        resolve_output_path(spark, output, "common-words"),
    )
    return stages["sorted"].rows


COMMON_TERMS_SQL = f"SELECT * FROM {sql.COMMON_WORDS}"


def common_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words common to both inputs, without ranking or materializing them."""
    data = Inputs(spark, data_dir)
    return overlap.common_terms(
        *(
            word_count(tokenize(side, "strip", data.stopwords))
            for side in _load_input_pair(data)
        )
    )


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same ranking as ``common_words``, without writing stage checkpoints or an output file."""
    return ranking.rank_terms(common_terms(spark, data_dir))


def write_ranked_tsv(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Export the common words as sorted part files, which suits large results, and read them back."""
    path = resolve_output_path(spark, output, "common-words")
    ranked = Ranking.of(common_terms(spark, data_dir), ranking.most_common_order())
    ranked_files.write_ranked_tsv(
        ranked, path, "common_count", "term", single_file=False
    )
    written_df = ranked_files.read_ranked_tsv(spark, path, "common_count", "term")
    return written_df.select("term", F.col("common_count").cast("long"))


COMMON_WORD_TOTALS_SQL = f"""
SELECT count(*) AS n_terms, CAST(coalesce(sum(common_count), 0) AS BIGINT) AS n_occurrences FROM {sql.COMMON_WORDS}"""


def common_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct terms and total occurrences common to both inputs."""
    return overlap.common_word_totals(
        overlap.shared_terms(_count_words_by_input(Inputs(spark, data_dir)))
    )


COMMON_WORDS_STAGES_SQL = f"""
WITH counts AS (
    UNPIVOT (SELECT count_input1, count_input2, common_count AS common, common_count AS sorted FROM {sql.COUNTS_BY_INPUT})
    ON COLUMNS(*) INTO NAME stage VALUE n)
SELECT stage, finished_in_run, count(*) FILTER (n > 0) AS n_rows, CAST(coalesce(sum(n), 0) AS BIGINT) AS count_sum
FROM (VALUES ('count_input1', 1), ('count_input2', 1), ('common', 2), ('sorted', 2)) AS stages(stage, finished_in_run)
LEFT JOIN counts USING (stage) GROUP BY ALL"""


def common_words_restart(
    spark: SparkSession, data_dir: str, output: PathLike | None = None
) -> DataFrame:
    """Stop the common-words job after the word count stages, resume it, and return per-stage totals.

    The ranking is written as a directory of sorted part files.
    """
    data = Inputs(spark, data_dir)
    job_args = (
        spark,
        *_load_input_pair(data),
        data.stopwords,
        resolve_output_path(spark, output, "common-words"),
    )
    work_dir = new_scratch_path(spark, "stages")
    run_common_words(*job_args, work_dir=work_dir, stop_after="count_input2")
    stages = run_common_words(*job_args, work_dir=work_dir, single_file=False)
    value_cols = {
        name: "occurrences" if name.startswith("count") else "common_count"
        for name in stages
    }
    return build_stage_report(stages, value_cols).withColumnRenamed(
        "value_sum", "count_sum"
    )


DISTINCTIVE_WORDS_SQL = f"""
SELECT term, CASE WHEN count_input1 > count_input2 THEN 'input1' ELSE 'input2' END AS folder,
       abs(count_input1 - count_input2) AS surplus, common_count = 0 AS exclusive
FROM {sql.COUNTS_BY_INPUT} WHERE count_input1 <> count_input2"""


def distinctive_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur more often in one input than in the other, with the difference in counts."""
    surplus = overlap.surplus_terms(_count_words_by_input(Inputs(spark, data_dir)))
    folder = F.when(F.col("is_left"), LEFT_FOLDER).otherwise(RIGHT_FOLDER)
    return surplus.select("term", folder.alias("folder"), "surplus", "exclusive")


KEYNESS_SQL = f"""
WITH counts AS (
    SELECT term, count_input1 AS a, count_input2 AS b, sum(a) OVER () / sum(a + b) OVER () AS share
    FROM {sql.COUNTS_BY_INPUT} WHERE a + b > 0)
SELECT term, a AS count_input1, b AS count_input2,
       2 * sign(a / (a + b) - share) * (CASE WHEN a > 0 THEN a * ln(a / (a + b) / share) ELSE 0 END
                                      + CASE WHEN b > 0 THEN b * ln(b / (a + b) / (1 - share)) ELSE 0 END) AS keyness
FROM counts"""


def word_keyness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's size-adjusted log-likelihood keyness: positive for the first input, negative for the second."""
    scored = overlap.keyness(_count_words_by_input(Inputs(spark, data_dir)))
    return format_report(
        scored, "*", left_count="count_input1", right_count="count_input2"
    )


COVERAGE_SQL = f"""
WITH tokens AS {sql.strip_tokens(sql.LINES)},
base AS (SELECT term, count(*) AS in_base FROM tokens WHERE folder = 'input1' GROUP BY term),
own AS (SELECT file_name, term, count(*) AS n FROM tokens WHERE folder = 'input2' GROUP BY ALL)
SELECT file_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_tokens, count(in_base) AS n_terms,
       CAST(coalesce(sum(least(n, in_base)) FILTER (in_base > 0), 0) AS BIGINT) AS n_occurrences,
       n_occurrences / nullif(n_tokens, 0) AS coverage
FROM (SELECT DISTINCT file_name FROM text_lines WHERE folder = 'input2')
LEFT JOIN own USING (file_name) LEFT JOIN base USING (term) GROUP BY file_name"""


def common_words_one_to_many(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each text in the second input, compute the fraction of its tokens covered by the entire first input."""
    data = Inputs(spark, data_dir)
    base_tokens, text_tokens = (
        tokenize(side, "strip", data.stopwords) for side in _load_input_pair(data)
    )
    doc_ids = (
        data.table("text_lines")
        .filter(F.col("folder") == RIGHT_FOLDER)
        .select("doc_id")
        .distinct()
    )
    coverage = overlap.coverage_by_base(
        doc_ids, word_count(text_tokens, ["doc_id"]), word_count(base_tokens)
    )
    return format_report(
        coverage, "file_name", "n_tokens", "n_terms", "n_occurrences", "coverage"
    )


_PAIR_CTES = f"""
WITH counts AS (SELECT file_name, term, count(*) AS n FROM {sql.strip_tokens(sql.LINES)} GROUP BY ALL),
common AS (
    SELECT pair_id, l.term, least(l.n, r.n) AS common_count
    FROM text_pairs JOIN counts AS l ON l.file_name = left_file
    JOIN counts AS r ON r.file_name = right_file AND r.term = l.term)"""

PAIR_WORDS_SQL = (
    f"{_PAIR_CTES} SELECT pair_id, rank, term, common_count FROM "
    + sql.with_rank("common", "common_count DESC, term", by="pair_id")
)


def common_words_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the common words of each requested text pair."""
    common_df = _build_pair_comparison(Inputs(spark, data_dir)).common_terms()
    return ranking.rank_terms(common_df, ["pair_id"]).select(
        "pair_id", "rank", "term", "common_count"
    )


PAIR_SUMMARY_SQL = f"""{_PAIR_CTES},
sizes AS (
    SELECT file_name, coalesce(sum(n), 0) AS n_tokens
    FROM (SELECT DISTINCT file_name FROM text_lines) LEFT JOIN counts USING (file_name) GROUP BY file_name),
answered AS (
    SELECT pair_id, count(term) AS n_terms, CAST(coalesce(sum(common_count), 0) AS BIGINT) AS n_occurrences,
           coalesce(n_occurrences / nullif(max(l.n_tokens + r.n_tokens) - n_occurrences, 0), 0) AS overlap
    FROM text_pairs JOIN sizes AS l ON l.file_name = left_file JOIN sizes AS r ON r.file_name = right_file
    LEFT JOIN common USING (pair_id) GROUP BY pair_id)
SELECT pair_id, CASE WHEN n_terms IS NULL THEN 'missing_input' ELSE 'ok' END AS status, n_terms, n_occurrences, overlap
FROM text_pairs LEFT JOIN answered USING (pair_id)"""


def pair_overlap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of overlap metrics per requested text pair, flagging pairs with a missing text."""
    return _build_pair_comparison(Inputs(spark, data_dir)).summary()


_COLLECTION_CTES = f"""
WITH counts AS (SELECT collection, term, count(*) AS n FROM {sql.strip_tokens(sql.CORPUS_WITH_METADATA)} GROUP BY ALL),
collections AS (SELECT DISTINCT collection FROM {sql.CORPUS_WITH_METADATA})"""

WORDS_ACROSS_COLLECTIONS_SQL = f"""{_COLLECTION_CTES}
SELECT term, count(*) AS n_collections, min(n) AS common_count, CAST(sum(n) AS BIGINT) AS total_count,
       count(*) = (SELECT count(*) FROM collections) AS in_all
FROM counts GROUP BY term HAVING count(*) >= 2"""


def common_words_many_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur in two or more collections."""
    data = Inputs(spark, data_dir)
    shared_terms = overlap.terms_across_inputs(
        _count_words_by_collection(data), _get_distinct_collections(data).count()
    )
    return shared_terms.withColumnRenamed("n_inputs", "n_collections")


OVERLAP_MATRIX_SQL = f"""{_COLLECTION_CTES},
cells AS (
    SELECT l.collection AS left_collection, r.collection AS right_collection
    FROM collections AS l JOIN collections AS r ON l.collection < r.collection),
common AS (
    SELECT l.collection AS left_collection, r.collection AS right_collection, term, least(l.n, r.n) AS n
    FROM counts AS l JOIN counts AS r USING (term))
SELECT left_collection, right_collection, count(term) AS n_terms, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_occurrences,
       first(term ORDER BY n DESC, term) AS top_term
FROM cells LEFT JOIN common USING (left_collection, right_collection) GROUP BY ALL"""


def collection_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of common words for each pair of collections."""
    data = Inputs(spark, data_dir)
    return overlap.overlap_matrix(
        _get_distinct_collections(data), _count_words_by_collection(data)
    )


def _load_input_pair(data: Inputs) -> tuple[DataFrame, DataFrame]:
    return data.folder(LEFT_FOLDER), data.folder(RIGHT_FOLDER)


def _count_words_by_input(data: Inputs) -> DataFrame:
    return overlap.count_terms_by_side(tokenize(data.sides, "strip", data.stopwords))


def _build_pair_comparison(data: Inputs) -> overlap.PairComparison:
    pairs = data.table("text_pairs").withColumnsRenamed(
        {"left_file": "left_id", "right_file": "right_id"}
    )
    return overlap.PairComparison(pairs, data.lines, data.stopwords)


def _get_distinct_collections(data: Inputs) -> DataFrame:
    return data.catalogue.select("collection").distinct()


def _count_words_by_collection(data: Inputs) -> DataFrame:
    return word_count(tokenize(data.corpus, "strip", data.stopwords), ["collection"])
