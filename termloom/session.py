"""SparkSession helpers and recommended settings for these jobs. The library works with any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import SparkSession

SETTINGS = {"spark.ui.enabled": "false", "spark.sql.adaptive.enabled": "true"}


def build_session(
    app_name: str = "termloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Configure the master and resources through ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether the application runs in local mode, in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, with a minimum of one partition per core."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


@lru_cache(maxsize=1)
def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smallest heap size across the driver and executors, each of which holds every broadcast table."""
    driver_heap = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return (
        driver_heap
        if is_local(spark)
        else min(
            driver_heap,
            spark._jsc.getConf().getSizeAsMb("spark.executor.memory", "1g") << 20,
        )
    )


@contextmanager
def with_default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply SQL settings without overriding any that the user has set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
