"""Backfill a streaming job from historical data.

All rows are delivered, split into a few chunks. The job stops after each chunk and resumes from its
checkpoint for the next, as it does when run on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from termloom.sources.filesystem import Location
from termloom.sources.folders import read_text_stream, write_files
from termloom.sources.scratch import new_scratch_path
from termloom.streaming.job import StreamJob


def replay_rows(job: StreamJob, df: DataFrame, n_chunks: int = 3) -> None:
    """Replay a DataFrame through a job as Parquet files in a watched folder."""
    spark = df.sparkSession
    staging_dir, input_dir = (
        Location(spark, new_scratch_path(spark, label))
        for label in ("waiting", "watched")
    )
    chunk_col = (F.monotonically_increasing_id() % n_chunks).alias("instalment")
    chunked_df = df.select(*StructType.fromDDL(job.input_schema).names, chunk_col)
    chunked_df.write.partitionBy("instalment").parquet(str(staging_dir))
    input_dir.make_folder()
    for chunk_id in range(n_chunks):
        partition_dir = staging_dir / f"instalment={chunk_id}"
        if partition_dir.exists():
            partition_dir.move_to(input_dir / str(chunk_id))
            job.catch_up(job.watch(str(input_dir)))


def replay_files(job: StreamJob, files: DataFrame, n_chunks: int = 3) -> None:
    """Replay ``(path, content)`` rows through a job as text files in a watched folder."""
    spark = files.sparkSession
    input_dir = new_scratch_path(spark, "watched")
    for chunk_id in range(n_chunks):
        write_files(
            files.filter(F.pmod(F.xxhash64("path"), F.lit(n_chunks)) == chunk_id),
            input_dir,
        )
        job.catch_up(read_text_stream(spark, input_dir))
