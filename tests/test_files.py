import bz2
import gzip
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termloom import (
    read_corpus,
    read_text,
    read_word_lines,
    read_word_tokens,
    write_ranked_tsv,
    write_ranked_tuples,
)
from termloom.plans.search import Corpus
from termloom.queries import files, single_search
from termloom.session import with_default_settings
from termloom.sources import folders, special_files
from termloom.sources.filesystem import Location
from termloom.sources.folders import write_files
from termloom.sources.rankings import Ranking
from termloom.sources.word_files import write_word_lines
from tests import brute_force
from tests.comparing import assert_same_rows


def split_lines(text):
    lines = re.split(r"\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def test_write_files_preserves_bytes(spark, tables, tmp_path):
    contents = {path: content for path, _, content in tables["inbox_files"]} | {
        "plain.gz": b"not compressed"
    }
    folder = tmp_path / "in box é%41+"
    write_files(
        spark.createDataFrame(list(contents.items()), "path string, content binary"),
        folder,
    )
    written = [path for path in folder.rglob("*") if path.is_file()]
    assert {
        str(path.relative_to(folder)): path.read_bytes() for path in written
    } == contents


def test_write_files_is_idempotent_and_never_overwrites(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"first")
    write_files(
        spark.createDataFrame([("a.txt", b"first")], "path string, content binary"),
        tmp_path,
    )
    with pytest.raises(Exception, match="another file is in the way"):
        write_files(
            spark.createDataFrame(
                [("a.txt", b"second")], "path string, content binary"
            ),
            tmp_path,
        )
    assert (tmp_path / "a.txt").read_bytes() == b"first"


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain relative path"):
        write_files(
            spark.createDataFrame([("../out.txt", b"")], "path string, content binary"),
            tmp_path / "inbox",
        )
    assert not (tmp_path / "out.txt").exists()


def test_reads_folder_as_documents(spark, tables, sample_dir):
    assert_same_rows(
        files.read_corpus(spark, sample_dir),
        brute_force.folder_documents(tables["inbox_files"]).items(),
    )


def test_reads_folder_as_lines(spark, tables, sample_dir):
    documents = brute_force.folder_documents(tables["inbox_files"])
    expected = [
        (name, line) for name, text in documents.items() for line in split_lines(text)
    ]
    assert_same_rows(files.read_text(spark, sample_dir), expected)


def test_search_folder_matches_brute_force(spark, tables, sample_dir):
    vectors = brute_force.index(
        brute_force.folder_documents(tables["inbox_files"]),
        brute_force.stop_entries(tables),
    )
    expected = brute_force.rank_documents(
        vectors, brute_force.saved_queries(tables)["query.txt"]
    )
    assert_same_rows(single_search.search_folder(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "largest_whole", [0, 24, 1 << 20], ids=["lines", "both", "whole"]
)
def test_postings_are_independent_of_read_mode(
    spark, tables, tmp_path, monkeypatch, largest_whole
):
    monkeypatch.setattr(folders, "MAX_WHOLE_FILE_BYTES", largest_whole)
    for path, _, content in tables["inbox_files"]:
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    texts = brute_force.folder_documents(tables["inbox_files"])

    corpus = Corpus.of(spark, tmp_path)
    term_counts = {
        name: Counter(brute_force.terms(text, "split", ["the"]))
        for name, text in texts.items()
    }
    assert corpus.count() == len(texts)
    assert_same_rows(
        corpus.postings("split", ["the"]),
        [(name, *item) for name in term_counts for item in term_counts[name].items()],
    )


@pytest.mark.parametrize("joined", [False, True], ids=["inlined", "joined"])
def test_folder_check_reports_file_statuses(spark, tables, sample_dir, request, joined):
    if joined:
        request.getfixturevalue("long_word_lists")
    paths_by_status = {
        "nested": [
            "old/upload0.txt",
            "year=2024/note.txt",
            "_temporary/part.txt",
            "folder._COPYING_/inner.gz",
        ],
        "hidden": [".draft.swp", "_SUCCESS", "_key=value", "_metadata", "_d._COPYING_"],
        "empty": ["empty.txt", "empty %+.txt", "blank.bz2"],
        "bad_encoding": ["broken.txt", "packed é%41.GZ"],
        "no_terms": ["only-mark.txt", "wordless.txt"],
    }
    status_by_path = {
        path: status for status, paths in paths_by_status.items() for path in paths
    }
    expected = [
        (
            path,
            status_by_path.get(path, "ok"),
            status_by_path.get(path) not in ("nested", "hidden"),
            len(content),
        )
        for path, _, content in tables["inbox_files"]
    ]
    assert_same_rows(files.corpus_folder_check(spark, sample_dir), expected)


def test_reads_single_file_with_glob_characters_in_name(spark, tmp_path):
    path = tmp_path / "notes [1]*.txt"
    path.write_bytes(b"one\r\ntwo")
    (tmp_path / "notes 1.txt").write_text("other")
    assert_same_rows(read_text(spark, path), [(path.name, "one"), (path.name, "two")])
    assert_same_rows(read_corpus(spark, path), [(path.name, "one\r\ntwo")])


def test_all_readers_support_decompression(spark, tmp_path):
    compressors = {"a.txt.gz": gzip.compress, "b.BZ2": bz2.compress, "c.txt": bytes}
    for name, compress in compressors.items():
        (tmp_path / name).write_bytes(compress(b"one\r\ntwo\n"))
    lines = [(name, line) for name in compressors for line in ("one", "two")]
    assert_same_rows(read_text(spark, tmp_path, decompress=True), lines)
    assert_same_rows(
        read_corpus(spark, tmp_path, decompress=True),
        [(name, "one\r\ntwo\n") for name in compressors],
    )
    corpus = Corpus(*folders.read_folder(spark, tmp_path, decompress=True))
    assert_same_rows(corpus.postings("split", None), [(*line, 1) for line in lines])


@pytest.mark.parametrize("name", ["plain.gz", "a._COPYING_"])
def test_file_with_special_suffix_is_read_in_byte_ranges(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(special_files, "RANGE_BYTES", 7)
    monkeypatch.setattr(special_files, "LOOKAHEAD_BYTES", 2)
    text = "a" + "".join(
        random.Random(1).choices(
            ["\r", "\n", "é", "\N{BYTE ORDER MARK}", "long" * 5], k=500
        )
    )
    (tmp_path / name).write_bytes(text.encode())
    assert_same_rows(
        read_text(spark, tmp_path / name), [(name, line) for line in split_lines(text)]
    )


def test_large_file_is_split_across_tasks_without_losing_lines(spark, tmp_path):
    lines = [f"line {number} é" for number in range(5_000)]
    (tmp_path / "long.txt").write_bytes("\r\n".join(lines).encode())
    with with_default_settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        rows = (
            read_text(spark, tmp_path)
            .select("text", F.spark_partition_id().alias("task"))
            .collect()
        )
    assert sorted(row.text for row in rows) == sorted(lines)
    assert len({row.task for row in rows}) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_empty_folder_has_no_documents(spark, tmp_path):
    assert (
        read_corpus(spark, tmp_path).count() == read_text(spark, tmp_path).count() == 0
    )


def test_word_list_line_and_token_formats(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_text("the\nThe\nof and\n a \t\n\nthe\n")
    assert sorted(row.term for row in read_word_lines(spark, path).collect()) == [
        "",
        " a \t",
        "The",
        "of and",
        "the",
    ]
    assert sorted(row.term for row in read_word_tokens(spark, path).collect()) == [
        "The",
        "a",
        "and",
        "of",
        "the",
    ]
    write_word_lines(read_word_tokens(spark, path), tmp_path / "copy.txt")
    assert (tmp_path / "copy.txt").read_text() == "The\na\nand\nof\nthe\n"


def test_missing_or_hidden_word_list_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_word_lines(spark, tmp_path / "absent.txt")
    (tmp_path / "_words.txt").write_text("the\n")
    with pytest.raises(ValueError, match="hidden"):
        read_word_lines(spark, tmp_path / "_words.txt")


@pytest.fixture
def ranked(spark):
    ranks_df = spark.range(1, 3_001).repartition(5).select(F.col("id").alias("rank"))
    return ranks_df.withColumns(
        {"score": 4_000 - F.col("rank"), "name": F.format_string('a "%d", é', "rank")}
    )


@pytest.mark.parametrize(
    ("write", "line"), [(write_ranked_tsv, "{}\t{}"), (write_ranked_tuples, "({},{})")]
)
def test_writes_single_file_in_rank_order(
    ranked, many_partitions, tmp_path, write, line
):
    path = tmp_path / "out" / "ranking.txt"
    write(ranked, path, "score", "name")
    expected = "".join(
        line.format(4_000 - rank, f'a "{rank}", é') + "\n" for rank in range(1, 3_001)
    )
    assert path.read_text(encoding="utf-8") == expected
    assert [entry.name for entry in path.parent.iterdir()] == ["ranking.txt"]
    with pytest.raises(FileExistsError):
        write(ranked.limit(1), path, "score", "name")
    assert path.read_text(encoding="utf-8") == expected


def test_writes_single_file_when_concat_is_unsupported(
    ranked, many_partitions, tmp_path, monkeypatch
):
    # Unlike the raw local file system, the checksummed one does not support concat.
    monkeypatch.setattr(Location, "_is_checksummed", lambda _: False)
    write_ranked_tsv(ranked, tmp_path / "ranking.txt", "rank", "name")
    lines = (tmp_path / "ranking.txt").read_bytes().splitlines()
    assert [int(line.split(b"\t")[0]) for line in lines] == list(range(1, 3_001))


def test_writes_part_files_in_rank_order(ranked, many_partitions, tmp_path):
    write_ranked_tsv(ranked, tmp_path / "ranking", "rank", "name", single_file=False)
    parts = sorted((tmp_path / "ranking").glob("part-*"))
    assert len(parts) > 1
    ranks = [
        int(line.split(b"\t")[0])
        for part in parts
        for line in part.read_bytes().splitlines()
    ]
    assert ranks == list(range(1, 3_001))


def test_empty_ranking_writes_empty_file(ranked, tmp_path):
    write_ranked_tsv(
        ranked.filter("rank < 0"), tmp_path / "ranking.txt", "score", "name"
    )
    assert (tmp_path / "ranking.txt").read_bytes() == b""
    write_ranked_tsv(
        Ranking.of(ranked.filter("rank < 0").drop("rank"), ["name"]),
        tmp_path / "stored",
        "score",
        "name",
    )
    assert (tmp_path / "stored").read_bytes() == b""


@pytest.mark.parametrize(
    "split_bytes", [3_000, 1 << 30], ids=["files split", "files packed"]
)
def test_materialized_ranking_is_written_in_order_without_shuffle(
    spark, ranked, many_partitions, tmp_path, split_bytes
):
    settings = {
        "parquet.block.size": 1_024,
        "spark.sql.files.maxRecordsPerFile": 350,
        "spark.sql.files.maxPartitionBytes": split_bytes,
        "spark.sql.files.minPartitionNum": 1,
    }
    with with_default_settings(spark, settings):
        ranking = Ranking.of(ranked.drop("rank"), [F.desc("score")], n=2_500)
        write_ranked_tsv(ranking, tmp_path / "ranking.txt", "score", "name")
    assert (
        "Exchange" not in ranking.runs._jdf.queryExecution().executedPlan().toString()
    )
    lines = (tmp_path / "ranking.txt").read_bytes().splitlines()
    assert [int(line.split(b"\t")[0]) for line in lines] == list(
        range(3_999, 1_499, -1)
    )


def test_rejects_name_containing_newline(ranked, tmp_path):
    with pytest.raises(Exception, match="cannot hold a line end"):
        write_ranked_tsv(
            ranked.withColumn("name", F.lit("two\nlines")),
            tmp_path / "ranking.txt",
            "score",
            "name",
        )
    assert not (tmp_path / "ranking.txt").exists()
