"""Tests for scratch storage, versioned tables, and corpus and index stores updated from a change feed."""

from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from termloom.operators.changes import sum_deltas
from termloom.plans.maintenance import CorpusStore, IndexStore
from termloom.sources import filesystem, scratch
from termloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
    get_shared_folder,
)
from termloom.sources.versions import (
    IncrementalTable,
    VersionedTable,
    VersionExpiredError,
)
from termloom.streaming.corpus import CHANGE_SCHEMA
from tests import brute_force
from tests.comparing import assert_same_rows
from tests.sample_data import BASE_TIMESTAMP


def timestamp_for_day(day_offset):
    return BASE_TIMESTAMP + timedelta(days=day_offset)


def get_first_input_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialized_tables_persist_in_shared_folder_until_scope_exit(spark):
    unscoped_dir = get_first_input_dir(materialize(spark.range(3), "kept"))
    with scratch_scope(spark):
        scoped_dir = get_first_input_dir(materialize(spark.range(3), "scoped"))
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()
    assert unscoped_dir.is_relative_to(urlparse(get_shared_folder(spark)).path)


@pytest.mark.parametrize("wait", [10, 0], ids=["observed", "recomputed"])
def test_materialize_with_metrics_returns_aggregates(spark, monkeypatch, wait):
    monkeypatch.setattr(scratch, "OBSERVATION_WAIT_SECONDS", wait)
    _, metrics = materialize_with_metrics(
        spark.range(5), "numbers", n_rows=F.count("*"), total=F.sum("id")
    )
    assert metrics == {"n_rows": 5, "total": 10}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_fake_session(master, conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(
            make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    assert get_shared_folder(make_fake_session("local[2]", {})).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {}))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    VersionedTable(spark, tmp_path).write(spark.range(3))
    with pytest.raises(Exception, match="disk full"):
        VersionedTable(spark, tmp_path).write(
            spark.range(9).filter("id < 8 OR raise_error('disk full') IS NULL")
        )
    assert VersionedTable(spark, tmp_path).read().count() == 3
    VersionedTable(spark, tmp_path).write(spark.range(9))
    assert VersionedTable(spark, tmp_path).read().count() == 9


def test_updates_are_idempotent_and_survive_compaction(spark, tmp_path):
    def open_table():
        return IncrementalTable(
            spark,
            tmp_path,
            sum_deltas(["key"], "n"),
            compact_every=2,
            schema="key string, n bigint",
        )

    assert open_table().read().count() == 0
    updates = {1: [("a", 1), ("b", 1)], 2: [("a", 2)], 3: [("b", -1)]}
    for version in (1, 2, 2, 3, 3):
        open_table().update(
            spark.createDataFrame(updates[version], "key string, n bigint"), version
        )
    assert_same_rows(open_table().read(), [("a", 3)])
    assert_same_rows(open_table().read(up_to=2), [("a", 3), ("b", 1)])
    assert_same_rows(open_table().read(up_to=1), [("a", 1), ("b", 1)])
    with pytest.raises(FileExistsError):
        open_table().create(open_table().read())


def get_input_dirs(df):
    return {uri.rpartition("/")[0] for uri in df.inputFiles()}


def list_version_dirs(root):
    return sorted(
        f"{version_dir.parent.name}/{int(version_dir.name[1:9])}"
        for version_dir in root.glob("*/v*")
    )


def total_parquet_bytes(root):
    return sum(path.stat().st_size for path in root.rglob("*.parquet"))


def test_small_updates_are_compacted_without_rewriting_snapshot(spark, tmp_path):
    table = IncrementalTable(spark, tmp_path, compact_every=2)
    table.create(spark.range(100, 50_000))
    for version in range(1, 8):
        table.update(spark.range(version, version + 1, numPartitions=1))
    assert (
        len(get_input_dirs(table.read())) == 4
        and len(list(tmp_path.glob("snapshots/v*"))) == 1
    )
    for version in (3, 4, 7):
        assert_same_rows(
            table.read(version).filter("id < 100"), zip(range(1, version + 1))
        )
    assert table.expire(1) == []
    assert list_version_dirs(tmp_path) == [
        "snapshots/0",
        "updates/4",
        "updates/6",
        "updates/7",
    ]


@pytest.fixture
def history(spark, tmp_path):
    table = IncrementalTable(spark, tmp_path)
    table.create(spark.range(1))
    for version in range(1, 5):
        table.update(spark.range(version, version + 1))
    return table


def test_interrupted_expire_preserves_retained_versions_and_can_be_retried(
    history, tmp_path, monkeypatch
):
    original_remove = filesystem.Location.remove_if_own

    def remove_and_interrupt(location):
        original_remove(location)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem.Location, "remove_if_own", remove_and_interrupt)
        history.expire(3, rewrite=True)
    assert [history.read(version).count() for version in history.kept_numbers()] == [
        3,
        4,
        5,
    ]
    assert history.expire(3, rewrite=True) == []
    assert [history.read(version).count() for version in history.kept_numbers()] == [
        3,
        4,
        5,
    ]
    assert list_version_dirs(tmp_path) == ["snapshots/2", "updates/3", "updates/4"]
    with pytest.raises(VersionExpiredError):
        history.read(1)


def test_expire_reports_dirs_from_previous_runs_without_deleting_them(
    history, tmp_path, monkeypatch
):
    monkeypatch.setattr(filesystem, "_own_folders", set())
    expired_dirs = [Path(urlparse(uri).path) for uri in history.expire(3, rewrite=True)]
    assert sorted(int(version_dir.name[1:9]) for version_dir in expired_dirs) == [
        0,
        1,
        2,
    ] and all(map(Path.exists, expired_dirs))


@pytest.fixture
def docs(spark):
    rows = [
        ("kept", timestamp_for_day(90), "cat dog"),
        ("rewritten", timestamp_for_day(90), "cat cat"),
        ("removed", timestamp_for_day(0), "dog eel"),
    ]
    return spark.createDataFrame(
        rows, "doc_id string, modified_at timestamp, text string"
    )


@pytest.fixture
def feed(spark):
    rows = [
        (9, "rewritten", "put", timestamp_for_day(1), "older"),
        (2, "rewritten", "put", timestamp_for_day(2), "tied and lower"),
        (3, "rewritten", "put", timestamp_for_day(2), "fox dog"),
        (4, "rewritten", "touch", timestamp_for_day(3), None),
        (5, "removed", "delete", timestamp_for_day(5), None),
        (6, "added", "put", timestamp_for_day(1), None),
        (7, "unknown", "delete", timestamp_for_day(1), None),
    ]
    return spark.createDataFrame(rows * 2, CHANGE_SCHEMA)


def test_merge_ignores_stale_and_duplicate_changes(spark, tmp_path, docs, feed):
    CorpusStore(spark, tmp_path).create(docs)
    late_changes_df = spark.createDataFrame(
        [(8, "removed", "put", timestamp_for_day(4), "back again")], CHANGE_SCHEMA
    )
    expected = [
        ("kept", timestamp_for_day(90), "cat dog"),
        ("rewritten", timestamp_for_day(2), "fox dog"),
        ("added", timestamp_for_day(1), None),
    ]
    for changes_df in (feed, late_changes_df, feed):
        CorpusStore(spark, tmp_path).merge(changes_df)
        assert_same_rows(
            CorpusStore(spark, tmp_path).read(),
            spark.createDataFrame(expected, docs.schema),
        )


def test_small_merge_has_low_write_amplification(spark, tmp_path, feed):
    store = CorpusStore(spark, tmp_path)
    store.create(
        spark.range(50_000).selectExpr(
            "string(id) AS doc_id", "now() AS modified_at", "uuid() AS text"
        )
    )
    bytes_before = total_parquet_bytes(tmp_path)
    store.merge(feed)
    assert (
        bytes_before < total_parquet_bytes(tmp_path) < 1.01 * bytes_before
        and store.read().count() == 50_002
    )


def test_interrupted_index_update_can_be_retried(
    spark, tmp_path, docs, feed, monkeypatch
):
    def read_stored_weights():
        return (
            IndexStore(spark, tmp_path, None).read().select("doc_id", "term", "weight")
        )

    def compute_expected_weights(texts):
        return [
            (doc_id, *entry)
            for doc_id, vector in brute_force.index(texts).items()
            for entry in vector.items()
        ]

    def raise_interrupted(_):
        raise InterruptedError

    IndexStore(spark, tmp_path, None).create(docs)
    with pytest.raises(Exception, match="bad feed"):
        IndexStore(spark, tmp_path, None).update(
            feed.withColumn("text", F.raise_error("bad feed").cast("string"))
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(IndexStore, "reweigh", raise_interrupted)
        IndexStore(spark, tmp_path, None).update(feed)
    assert_same_rows(
        read_stored_weights(),
        compute_expected_weights(
            {"kept": "cat dog", "rewritten": "cat cat", "removed": "dog eel"}
        ),
    )

    IndexStore(spark, tmp_path, None).update(feed)
    assert IndexStore(spark, tmp_path, None).expire(1, rewrite=True) == []
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 2
    assert_same_rows(
        read_stored_weights(),
        compute_expected_weights(
            {"kept": "cat dog", "rewritten": "fox dog", "added": None}
        ),
    )


def test_index_store_rejects_changed_stopwords(spark, tmp_path, long_word_lists):
    def make_stopwords_df(*words):
        return spark.createDataFrame([(word,) for word in words], "term string")

    IndexStore(spark, tmp_path, make_stopwords_df("the", "of"))
    IndexStore(spark, tmp_path, make_stopwords_df("of", "the", "of"))
    with pytest.raises(ValueError, match="another value"):
        IndexStore(spark, tmp_path, make_stopwords_df("the"))
