"""Base class and shared settings for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from termloom.plans.maintenance import PostingsStore
from termloom.session import with_default_settings, is_local
from termloom.sources.filesystem import PathLike, escape_glob
from termloom.sources.folders import UNLIMITED_FILE_AGE
from termloom.sources.scratch import new_scratch_path, scratch_scope
from termloom.sources.versions import IncrementalTable

# State grows with the vocabulary and the number of distinct IDs, so it is stored off-heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}
# A replayed batch reads the version before the latest.
VERSIONS_RETAINED_FOR_REPLAY = 2


class StreamJob(ABC):
    """A streaming query and the tables it maintains under ``root``.

    The checkpoint is also stored there, so a job opened on the same root resumes where it stopped.
    Each batch is written under its batch number, which makes replays after a failure idempotent.
    """

    input_schema: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, root: PathLike):
        self._spark = spark
        self._root = root

    def watch(self, folder: PathLike, files_per_batch: int | None = None) -> DataFrame:
        """Stream Parquet files from a folder and its subfolders using ``input_schema``."""
        reader = self._spark.readStream.schema(self.input_schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.option("maxFileAge", UNLIMITED_FILE_AGE).parquet(
            escape_glob(folder), recursiveFileLookup=True
        )

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, or ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self._prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self._root}/checkpoint")
            .foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        # State partitions are never coalesced, and Spark's default of 200 is far too many for one machine.
        local_settings = {
            "spark.sql.shuffle.partitions": self._spark.sparkContext.defaultParallelism
        }
        with with_default_settings(
            self._spark,
            STATE_STORE_SETTINGS | (local_settings if is_local(self._spark) else {}),
        ):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        settings = {
            # A file stream would otherwise launch one listing task per file in the backlog.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": self._spark.sparkContext.defaultParallelism,
            # A stream with a Python source would otherwise end after one batch, even if that was only a replay.
            "spark.sql.streaming.triggerAvailableNowWrapper.enabled": True,
        }
        with with_default_settings(self._spark, settings):
            self.start(stream).awaitTermination()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last committed batch."""

    def expire(self) -> list[str]:
        """Expire versions superseded by compaction. Call between runs; see ``IncrementalTable.expire``."""
        return [
            folder
            for table in self._tables()
            for folder in table.expire(VERSIONS_RETAINED_FOR_REPLAY)
        ]

    @abstractmethod
    def _tables(self) -> list[IncrementalTable | PostingsStore]:
        """Return the tables updated by each batch."""

    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def _absorb(self, batch: DataFrame, batch_number: int) -> None:
        """Apply one micro-batch to the stored tables. Batch numbers start at 1."""

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self._spark):
            self._absorb(batch, batch_id + 1)

    def _settle(self, batch: DataFrame) -> DataFrame:
        """Materialize a batch so its stateful plan runs once, and read it back in the AQE-enabled session."""
        path = new_scratch_path(self._spark, "batch")
        batch.write.parquet(path)
        return self._spark.read.schema(batch.schema).parquet(escape_glob(path))
