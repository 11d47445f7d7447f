"""Check that the output of the built-in queries can be persisted and read back."""

import pyarrow.parquet as pq
import pytest

from termloom.queries import (
    audits,
    batch_search,
    files,
    indexing,
    overlap,
    single_search,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql


def read_output_lines(path):
    parts = sorted(path.glob("part-*")) if path.is_dir() else [path]
    return b"".join(part.read_bytes() for part in parts).decode().split("\n")[:-1]


@pytest.mark.parametrize(
    ("query", "statement", "in_parts"),
    [
        (single_search.search, single_search.RANKING_SQL, False),
        (single_search.search_restart, single_search.RANKING_SQL, True),
        (overlap.common_words, overlap.RANKED_COMMON_WORDS_SQL, False),
        (overlap.common_words_restart, overlap.RANKED_COMMON_WORDS_SQL, True),
    ],
    ids=["search", "search_restart", "common_words", "common_words_restart"],
)
def test_ranking_output_matches_reference_sql(
    spark, sample_dir, many_partitions, tmp_path, query, statement, in_parts
):
    query(spark, sample_dir, tmp_path / "out")
    fields = (line.split("\t") for line in read_output_lines(tmp_path / "out"))
    written_rows = [
        (rank, label, float(value)) for rank, (value, label) in enumerate(fields, 1)
    ]
    assert_same_rows(
        written_rows,
        [
            (*row[:2], float(row[2]))
            for row in collect_rows(run_sql(statement, sample_dir))
        ],
    )
    assert (tmp_path / "out").is_dir() == in_parts


@pytest.mark.parametrize(
    "query",
    [
        indexing.index_roundtrip,
        indexing.term_top_files,
        batch_search.search_batch,
        files.read_corpus,
    ],
)
def test_parquet_output_round_trips_and_is_not_overwritten(
    spark, sample_dir, tmp_path, query
):
    result_df = query(spark, sample_dir, tmp_path / "out")
    assert_same_rows(collect_rows(pq.read_table(tmp_path / "out")), result_df)
    with pytest.raises(FileExistsError):
        query(spark, sample_dir, tmp_path / "out")


def test_folder_check_writes_only_flagged_files(spark, sample_dir, tmp_path):
    flagged_rows = collect_rows(
        files.corpus_folder_check(spark, sample_dir, tmp_path / "out").filter(
            "status <> 'ok'"
        )
    )
    assert flagged_rows
    assert_same_rows(collect_rows(pq.read_table(tmp_path / "out")), flagged_rows)


def test_stop_word_candidates_writes_only_unlisted_terms(spark, sample_dir, tmp_path):
    candidates = audits.stop_word_candidates(
        spark, sample_dir, tmp_path / "out"
    ).collect()
    assert {row.listed for row in candidates} == {True, False}
    assert read_output_lines(tmp_path / "out") == sorted(
        row.term for row in candidates if not row.listed
    )
