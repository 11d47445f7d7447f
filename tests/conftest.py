from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from termloom.operators import word_lists
from termloom.operators.joins import BROADCAST_CONFIG_KEY
from termloom.session import with_default_settings
from tests import sample_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the generated tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables() -> dict[str, list[tuple]]:
    return sample_data.build_tables()


@pytest.fixture(scope="session")
def sample_dir(tables, tmp_path_factory) -> str:
    return sample_data.write_tables(tables, tmp_path_factory.mktemp("sample"))


@pytest.fixture
def little_memory(spark):
    """Lower the broadcast thresholds so test tables are too large to broadcast, as in production."""
    with with_default_settings(
        spark, {BROADCAST_CONFIG_KEY: 4_096, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield


@pytest.fixture
def many_partitions(spark):
    """Prevent AQE from coalescing a small shuffle into one partition."""
    with with_default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def long_word_lists(monkeypatch):
    """Treat every word list as too long to inline."""
    monkeypatch.setattr(word_lists, "MAX_INLINE_WORDS", 0)
