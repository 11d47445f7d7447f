"""Test the file-to-file jobs through the library API and the CLI, including resuming from checkpoints."""

import gzip
import os

import pyarrow.parquet as pq
import pytest

from termloom import run_common_words, run_search, run_search_in_stages, save_index
from termloom.cli import main
from termloom.plans.stages import run_stages
from tests import brute_force
from tests.comparing import assert_same_rows

DOCUMENTS = {
    "a (1).txt": "apple apple banana",
    "b.txt": "banana=cherry\nthe, cherry",
    "c.txt": "The date",
    "d.txt": "",
}


@pytest.fixture
def here(tmp_path):
    (tmp_path / "docs").mkdir()
    for name, text in DOCUMENTS.items():
        (tmp_path / "docs" / name).write_text(text)
    (tmp_path / "other.txt").write_text("Apple! Apple? Apple.\nThe banana\n")
    (tmp_path / "stop.txt").write_text("the\n")
    (tmp_path / "query.txt").write_text("apple\ncherry\nbanana date\n")
    return tmp_path


def make_failing_df(spark):
    return spark.range(1).selectExpr(
        "string(id) AS doc_id", "string(raise_error('gone')) AS text"
    )


def read_ranking(path, separator="\t"):
    lines = [
        line[1:-1] if separator == "," else line
        for line in path.read_text().splitlines()
    ]
    fields = [line.split(separator, 1) for line in lines]
    return [(rank, name, float(score)) for rank, (score, name) in enumerate(fields, 1)]


def expected_ranking(query=("apple", "cherry"), profile="split"):
    return brute_force.rank_documents(
        brute_force.index(DOCUMENTS, ["the"], profile), query
    )


def run_cli(*args):
    return main([str(arg) for arg in args])


def test_cli_common_words(spark, here, capsys):
    args = (
        "common-words",
        here / "docs",
        here / "other.txt",
        here / "out.tsv",
        "--stop-words",
        here / "stop.txt",
    )
    assert run_cli(*args) == 0
    assert (here / "out.tsv").read_text() == "2\tapple\n1\tbanana\n"
    assert run_cli(*args) == 1
    assert "exists already" in capsys.readouterr().err


def test_cli_search_in_default_and_ascii_modes(spark, here):
    options = ("--stop-words", here / "stop.txt", "--query", here / "query.txt")
    assert run_cli("search", here / "docs", here / "out.tsv", *options) == 0
    assert_same_rows(read_ranking(here / "out.tsv"), expected_ranking())
    assert (
        run_cli(
            "search", here / "docs", here / "out.txt", *options, "--ascii", "--top", 2
        )
        == 0
    )
    expected = expected_ranking(["apple", "cherry", "banana", "date"], "split_ascii")
    assert_same_rows(read_ranking(here / "out.txt", ","), expected[:2])


def test_cli_rewrites_output_from_work_dir_without_corpus(spark, here):
    options = (
        "--stop-words",
        here / "stop.txt",
        "--query",
        here / "query.txt",
        "--work-dir",
        here / "work",
    )
    assert run_cli("search", here / "docs", here / "out.tsv", *options) == 0
    (here / "docs").rename(here / "archived")
    assert run_cli("search", here / "docs", here / "parts", *options, "--parts") == 0
    parts = sorted((here / "parts").glob("part-*"))
    assert (
        "".join(part.read_text() for part in parts)
        == (here / "out.tsv").read_text()
        != ""
    )


def test_cli_searches_compressed_files(spark, here):
    (here / "docs" / "e.gz").write_bytes(gzip.compress(b"apple"))
    options = (
        "--stop-words",
        here / "stop.txt",
        "--query",
        here / "query.txt",
        "--work-dir",
        here / "work",
    )
    for output in ("first.tsv", "resumed.tsv"):
        assert (
            run_cli(
                "search",
                here / "docs",
                here / output,
                *options,
                "--decompress",
                "--top",
                1,
            )
            == 0
        )
        assert (here / output).read_text() == "1.0\te.gz\n"


def test_cli_index_then_lookup(spark, here):
    assert (
        run_cli(
            "index", here / "docs", here / "index", "--stop-words", here / "stop.txt"
        )
        == 0
    )
    assert (
        run_cli(
            "lookup", here / "index", here / "out.tsv", "--query", here / "query.txt"
        )
        == 0
    )
    assert_same_rows(read_ranking(here / "out.tsv"), expected_ranking())


def test_cli_lookup_rejects_incomplete_index(spark, here, capsys):
    save_index(
        spark.sql("SELECT 'a.txt' AS doc_id, 'apple' AS term, 1D AS weight"),
        here / "index",
    )
    (here / "index" / "_SUCCESS").unlink()
    assert (
        run_cli(
            "lookup", here / "index", here / "out.tsv", "--query", here / "query.txt"
        )
        == 1
    )
    assert (
        "not written to its end" in capsys.readouterr().err
        and not (here / "out.tsv").exists()
    )


def test_cli_usage_error_exits_with_code_2():
    with pytest.raises(SystemExit) as exc_info:
        run_cli("common-words", "only-one-input")
    assert exc_info.value.code == 2


@pytest.mark.parametrize("name", ["corpus", "stopwords", "query"])
def test_search_with_missing_input_fails_before_writing(spark, here, name):
    inputs = {
        "corpus": here / "docs",
        "stopwords": ["the"],
        "query": ["apple"],
        "output": here / "out.tsv",
    }
    with pytest.raises(ValueError, match=f"missing job argument: {name}"):
        run_search(spark, **inputs | {name: None})
    with pytest.raises(FileNotFoundError):
        run_search(spark, **inputs | {name: here / "absent"})
    assert not (here / "out.tsv").exists()


def test_common_words_restart_skips_completed_stages(spark, here):
    args = (["the"], here / "out.tsv")
    options = {"work_dir": here / "work", "input_id": "the same inputs"}
    docs_df = spark.createDataFrame(
        list(DOCUMENTS.items()), "doc_id string, text string"
    )
    with pytest.raises(Exception, match="gone"):
        run_common_words(spark, docs_df, make_failing_df(spark), *args, **options)
    assert not (here / "out.tsv").exists()

    stages = run_common_words(
        spark, make_failing_df(spark), here / "other.txt", *args, **options
    )
    assert [stage.finished_in_run for stage in stages.values()] == [1, 2, 2, 2]
    assert (here / "out.tsv").read_text() == "2\tapple\n1\tbanana\n"


def test_search_restart_does_not_reread_corpus(spark, here):
    args = (here / "stop.txt", here / "query.txt", here / "out.tsv", here / "work")
    run_search_in_stages(spark, here / "docs", *args, stop_after="tf")
    assert not (here / "out.tsv").exists()

    (here / "docs").rename(here / "archived")
    stages = run_search_in_stages(spark, here / "docs", *args)
    assert [stage.finished_in_run for stage in stages.values()] == [1, 1, 2, 2, 2, 2]
    assert_same_rows(read_ranking(here / "out.tsv"), expected_ranking())


def test_incomplete_stage_is_recomputed(spark, tmp_path):
    run_stages(
        spark,
        tmp_path,
        {"first": lambda _: spark.range(3), "second": lambda _: spark.range(99)},
    )
    next((tmp_path / "stages" / "second").glob("*/_SUCCESS")).unlink()

    stages = run_stages(
        spark,
        tmp_path,
        {
            "first": lambda _: make_failing_df(spark),
            "second": lambda outputs: outputs["first"],
        },
    )
    assert [
        (stage.finished_in_run, stage.rows.count()) for stage in stages.values()
    ] == [(1, 3), (2, 3)]


def test_rejects_unknown_stage(spark, tmp_path):
    with pytest.raises(ValueError, match="no stage is called"):
        run_stages(
            spark, tmp_path, {"only": lambda _: spark.range(1)}, stop_after="other"
        )


def test_restart_rejects_changed_query(spark, here):
    args = (here / "out.tsv", here / "work")
    run_search_in_stages(
        spark,
        here / "docs",
        ["the"],
        ["apple", "date"],
        *args,
        stop_after="corpus_size",
    )
    run_search_in_stages(
        spark,
        here / "docs",
        here / "stop.txt",
        ["date", "apple"],
        *args,
        stop_after="corpus_size",
    )
    with pytest.raises(ValueError, match="another value"):
        run_search_in_stages(spark, here / "docs", ["the"], ["cherry"], *args)


def test_restart_rejects_corpus_with_added_files(spark, here):
    args = (spark, here / "docs", ["the"], ["apple"], here / "out.tsv", here / "work")
    run_search_in_stages(*args, stop_after="corpus_size")
    (here / "docs" / "e.txt").write_text("apple")
    with pytest.raises(ValueError, match="'corpus_size' was made from other files"):
        run_search_in_stages(*args)


def test_restart_allows_replacing_only_unprocessed_inputs(spark, here):
    def run_job(left, right, stop_after):
        options = {"work_dir": here / "work", "stop_after": stop_after}
        return run_common_words(
            spark, here / left, here / right, ["the"], here / "out.tsv", **options
        )

    run_job("docs", "query.txt", "count_input1")
    assert_same_rows(
        run_job("docs", "other.txt", "count_input2")["count_input2"].rows,
        [("apple", 3), ("banana", 1)],
    )
    with pytest.raises(ValueError, match="'count_input2' was made from other files"):
        run_job("docs", "query.txt", None)


def run_common_words_with_left_input(spark, base_dir, left, **options):
    options |= {"work_dir": base_dir / "work", "stop_after": "count_input1"}
    return run_common_words(
        spark, left, base_dir / "docs", [], base_dir / "out.tsv", **options
    )


@pytest.mark.parametrize("ids", [(None, None), ("cats", "dogs")])
def test_restart_rejects_changed_input_rows(spark, here, ids):
    run_common_words_with_left_input(
        spark, here, spark.createDataFrame([("cat",)], "text string"), input_id=ids[0]
    )
    with pytest.raises(ValueError, match="made from other files or rows"):
        run_common_words_with_left_input(
            spark,
            here,
            spark.createDataFrame([("dog",)], "text string"),
            input_id=ids[1],
        )


@pytest.mark.parametrize("as_table", [False, True], ids=["path", "table"])
def test_restart_rejects_modified_file_of_same_size(spark, here, as_table):
    path = here / "pets 100%.txt"

    def get_source():
        return spark.read.text(str(path)).toDF("text") if as_table else path

    path.write_text("cat")
    os.utime(path, (1_000, 1_000))
    run_common_words_with_left_input(spark, here, get_source())
    assert (
        run_common_words_with_left_input(spark, here, get_source())[
            "count_input1"
        ].finished_in_run
        == 1
    )
    path.write_text("dog")
    with pytest.raises(ValueError, match="made from other files"):
        run_common_words_with_left_input(spark, here, get_source())


def test_restart_rejects_changed_filter_on_same_files(spark, here):
    lines_df = spark.read.text(str(here / "query.txt")).toDF("text")
    run_common_words_with_left_input(spark, here, lines_df.filter("text = 'apple'"))
    with pytest.raises(ValueError, match="made from other files or rows"):
        run_common_words_with_left_input(
            spark, here, lines_df.filter("text = 'cherry'")
        )


def test_sorted_stage_is_stored_in_rank_order(spark, many_partitions, here):
    texts_df = spark.range(500).selectExpr(
        "repeat('w' || id || ' ', int(id % 7 + 1)) AS text"
    )
    ranked_df = run_common_words(
        spark, texts_df, texts_df, [], here / "out.tsv", work_dir=here / "work"
    )["sorted"].rows
    parts = sorted((here / "work" / "stages" / "sorted").glob("*/part-*"))
    stored_terms = [
        term for part in parts for term in pq.read_table(part)["term"].to_pylist()
    ]
    assert len(parts) > 1 and stored_terms == [
        row.term for row in sorted(ranked_df.collect())
    ]
    assert stored_terms == sorted(
        stored_terms, key=lambda term: (-(int(term[1:]) % 7), term)
    )
