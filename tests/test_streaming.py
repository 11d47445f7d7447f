"""Tests for streaming jobs with late files, replays and restarts. Final results are also checked against SQL."""

import math
import os
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from termloom import build_index
from termloom.plans.maintenance import PostingsStore
from termloom.queries import streams
from termloom.session import with_default_settings
from termloom.sources.folders import read_text_stream
from termloom.streaming.corpus import LiveFrequencies
from termloom.streaming.searching import QueryAlerts, RequestAnswers
from termloom.streaming.totals import CommonWords, DailyRequestWords, WordCounts
from tests import brute_force
from tests.comparing import assert_same_rows, collect_rows
from tests.sample_data import BASE_TIMESTAMP


def append_input_batch(spark, job, input_dir, rows):
    spark.createDataFrame(rows, job.input_schema).repartition(1).write.mode(
        "append"
    ).parquet(str(input_dir))


def crash_before_checkpoint_commit(job, input_dir):
    """Fail the job after a micro-batch is written to the tables but before it is committed to the checkpoint."""
    process_batch = job._absorb

    def process_batch_and_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise OSError("power cut")

    job._absorb = process_batch_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.catch_up(job.watch(input_dir))


def test_folder_stream_word_counts_match_brute_force(spark, tables, sample_dir):
    texts = brute_force.folder_documents(tables["inbox_files"]).values()
    stopwords = brute_force.stop_entries(tables)
    expected = Counter(
        term for text in texts for term in brute_force.terms(text, "strip", stopwords)
    )
    assert_same_rows(
        streams.stream_folder_word_count(spark, sample_dir), expected.items()
    )


def test_running_stream_processes_file_with_old_mtime(spark, tmp_path):
    input_dir = tmp_path / "watched"
    input_dir.mkdir()
    (input_dir / "new.txt").write_text("cat dog")
    job = WordCounts(spark, tmp_path / "job")
    query = job.start(read_text_stream(spark, input_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_same_rows(job.result(), [("cat", 1), ("dog", 1)])
        (tmp_path / "old.txt").write_text("cat")
        os.utime(tmp_path / "old.txt", (1_000, 1_000))
        (tmp_path / "old.txt").rename(input_dir / "old.txt")
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.result(), [("cat", 2), ("dog", 1)])


def test_rocksdb_aggregates_are_correct_after_replay(spark, tmp_path):
    def make_job():
        return CommonWords(spark, tmp_path / "job")

    input_dir = tmp_path / "feed"
    append_input_batch(
        spark, make_job(), input_dir, [(True, "cat cat dog"), (False, "cat")]
    )
    crash_before_checkpoint_commit(make_job(), input_dir)
    append_input_batch(spark, make_job(), input_dir, [(False, "dog dog eel")])
    make_job().catch_up(make_job().watch(input_dir))
    assert make_job().expire() == []
    assert_same_rows(make_job().result(), [("cat", 2, 1, 1), ("dog", 1, 2, 1)])
    assert list(tmp_path.rglob("*.changelog")) and not list(tmp_path.rglob("*.delta"))


def test_session_can_override_state_store_provider(spark, tmp_path):
    job = WordCounts(spark, tmp_path / "job")
    append_input_batch(spark, job, tmp_path / "feed", [("cat",)])
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with with_default_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": hdfs_provider}
    ):
        job.catch_up(job.watch(tmp_path / "feed"))
    assert list(tmp_path.rglob("*.delta"))


def test_files_with_special_suffixes_are_counted_once_after_crash(spark, tmp_path):
    def make_job():
        job = WordCounts(spark, tmp_path / "job")
        job.watch = lambda folder: read_text_stream(spark, folder)
        return job

    (input_dir := tmp_path / "watched").mkdir()
    for filename in ("a.txt", "a.gz", "a._COPYING_"):
        (input_dir / filename).write_text("cat")
    crash_before_checkpoint_commit(make_job(), input_dir)
    (input_dir / "b._COPYING_").write_text("dog")
    make_job().catch_up(read_text_stream(spark, input_dir))
    assert_same_rows(make_job().result(), [("cat", 3), ("dog", 1)])


def test_daily_word_counts_handle_replayed_duplicate_and_late_requests(spark, tmp_path):
    def make_job():
        return DailyRequestWords(spark, tmp_path / "job", ["the"])

    input_dir = tmp_path / "feed"
    later_ts = BASE_TIMESTAMP + timedelta(days=6)
    first_request = (1, BASE_TIMESTAMP, BASE_TIMESTAMP, "the cat cat")
    append_input_batch(
        spark, make_job(), input_dir, [first_request, (2, None, later_ts, "dog")]
    )
    crash_before_checkpoint_commit(make_job(), input_dir)
    append_input_batch(
        spark,
        make_job(),
        input_dir,
        [first_request, (3, BASE_TIMESTAMP, later_ts, "cat")],
    )
    make_job().catch_up(make_job().watch(input_dir))
    assert_same_rows(
        make_job().result(),
        [(BASE_TIMESTAMP.date(), "cat", 2), (later_ts.date(), "dog", 1)],
    )


def make_alerts_job(spark, root, word="cat", threshold=0.5):
    return QueryAlerts(
        spark,
        root,
        spark.sql(f"SELECT 'q' AS query_id, '{word}' AS term"),
        threshold,
        None,
    )


def test_alerts_are_emitted_exactly_once(spark, tmp_path):
    input_dir = tmp_path / "feed"
    job_dir = tmp_path / "job"
    job = make_alerts_job(spark, job_dir)
    first_change = (1, "x", "put", BASE_TIMESTAMP, "cat unknown")
    job.create(
        spark.createDataFrame(
            [("a", "cat"), ("b", "dog")], "doc_id string, text string"
        )
    )
    append_input_batch(
        spark, job, input_dir, [first_change, (2, "y", "put", BASE_TIMESTAMP, "dog")]
    )
    crash_before_checkpoint_commit(job, input_dir)
    append_input_batch(
        spark,
        job,
        input_dir,
        [first_change, (3, "x", "put", BASE_TIMESTAMP, "cat dog")],
    )
    make_alerts_job(spark, job_dir).catch_up(job.watch(input_dir))
    assert_same_rows(job.result(), [(1, "q", "x", 1.0), (3, "q", "x", math.sqrt(0.5))])


@pytest.mark.parametrize(
    "change", [{"word": "dog"}, {"threshold": 0.6}], ids=["queries", "threshold"]
)
def test_alerts_job_rejects_changed_config_on_restart(spark, tmp_path, change):
    make_alerts_job(spark, tmp_path)
    with pytest.raises(ValueError, match="another value"):
        make_alerts_job(spark, tmp_path, **change)


def test_frequencies_handle_replayed_and_late_changes(spark, tmp_path):
    def make_job():
        return LiveFrequencies(spark, tmp_path / "job", None)

    input_dir = tmp_path / "feed"
    later_ts = BASE_TIMESTAMP + timedelta(days=1)
    docs = [("a", "cat dog"), ("b", "dog eel"), ("c", "dog")]
    make_job().create(spark.createDataFrame(docs, "doc_id string, text string"))
    append_input_batch(
        spark,
        make_job(),
        input_dir,
        [(1, "a", "put", later_ts, "fox dog"), (2, "b", "delete", later_ts, None)],
    )
    crash_before_checkpoint_commit(make_job(), input_dir)
    append_input_batch(
        spark,
        make_job(),
        input_dir,
        [
            (3, "a", "put", BASE_TIMESTAMP, "stale"),
            (4, "b", "put", BASE_TIMESTAMP, "stale"),
        ],
    )
    make_job().catch_up(make_job().watch(input_dir, files_per_batch=10))
    assert_same_rows(
        make_job().result(), [("dog", 2, 2, 0.0), ("fox", 1, 2, math.log(2))]
    )


def test_frequencies_recover_from_incomplete_create(spark, tmp_path):
    docs_df = spark.createDataFrame([("a", "cat")], "doc_id string, text string")
    PostingsStore(spark, tmp_path / "job" / "counts", None).create(docs_df)
    job = LiveFrequencies(spark, tmp_path / "job", None)
    append_input_batch(
        spark, job, tmp_path / "feed", [(1, "b", "put", BASE_TIMESTAMP, "cat")]
    )
    job.catch_up(job.watch(tmp_path / "feed"))
    assert_same_rows(job.result(), [("cat", 2, 2, 0.0)])


def test_requests_are_answered_exactly_once(spark, tmp_path):
    def make_job():
        return RequestAnswers(spark, tmp_path / "job")

    input_dir = tmp_path / "feed"
    make_job().create(
        build_index(
            spark.createDataFrame(
                [(7, "cat"), (8, "dog")], "doc_id bigint, text string"
            )
        )
    )
    append_input_batch(
        spark, make_job(), input_dir, [(1, "dog cat"), (1, "dog cat"), (2, None)]
    )
    crash_before_checkpoint_commit(make_job(), input_dir)
    append_input_batch(
        spark,
        make_job(),
        input_dir,
        [(1, "dog cat"), (3, "dog"), (4, " cat\ndog cat"), (5, "")],
    )
    resumed_job, search_calls = make_job(), []
    resumed_job._search = lambda queries_df: search_calls.append(
        sorted(collect_rows(queries_df.select("words")))
    ) or make_job()._search(queries_df)
    resumed_job.catch_up(make_job().watch(input_dir))
    replayed_queries, new_queries = search_calls
    assert replayed_queries == [([],), (["cat", "dog"],)] and new_queries == [
        (["dog"],)
    ]
    expected = [
        (1, 2, 7, 1.0),
        (2, 0, None, None),
        (3, 1, 8, 1.0),
        (4, 2, 7, 1.0),
        (5, 0, None, None),
    ]
    assert_same_rows(make_job().result(), expected)
