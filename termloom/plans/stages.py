"""Resumable jobs composed of checkpointed stages."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.plans.provenance import Source, record_or_validate_source
from termloom.sources.filesystem import Location, PathLike
from termloom.sources.scratch import scratch_scope
from termloom.sources.versions import VersionedTable


@dataclass(frozen=True)
class Stage:
    """A stage's checkpointed output and the number of the run that wrote it."""

    rows: DataFrame
    finished_in_run: int


# Builds a stage's output from the outputs of upstream stages, keyed by stage name.
StageBuilder = Callable[[Mapping[str, DataFrame]], DataFrame]


def run_stages(
    spark: SparkSession,
    work_dir: PathLike,
    builders: Mapping[str, StageBuilder],
    stop_after: str | None = None,
    sources: Mapping[str, Source] | None = None,
    input_id: str | None = None,
) -> dict[str, Stage]:
    """Run the stages in order and checkpoint each under ``work_dir``, skipping those already completed.

    Partially written stages are recomputed, and stage failures propagate. A stage's intermediate tables
    are deleted as soon as it is checkpointed.

    A work directory belongs to one job and one set of inputs. ``sources`` maps stage names to their
    inputs, and a checkpoint built from a different input is rejected; see ``record_or_validate_source``.
    """
    if stop_after is not None and stop_after not in builders:
        raise ValueError(
            f"no stage is called {stop_after!r}; the stages are {list(builders)}"
        )
    runs_dir = Location(spark, work_dir) / "runs"
    run_number = len(runs_dir.child_names()) + 1
    (runs_dir / str(run_number)).make_folder()

    stages: dict[str, Stage] = {}
    for name, builder in builders.items():
        table = VersionedTable(spark, f"{work_dir}/stages/{name}")
        checkpoint = table.newest()
        if sources and name in sources:
            record_or_validate_source(
                spark,
                runs_dir / f"{checkpoint.number if checkpoint else run_number}/{name}",
                sources[name],
                input_id,
            )
        if checkpoint:
            stages[name] = Stage(table.read(checkpoint), checkpoint.number)
        else:
            with scratch_scope(spark):
                stage_df = builder(
                    {
                        upstream_name: stage.rows
                        for upstream_name, stage in stages.items()
                    }
                )
                stages[name] = Stage(table.write(stage_df, run_number), run_number)
        if name == stop_after:
            break
    return stages


def build_stage_report(
    stages: Mapping[str, Stage], value_columns: Mapping[str, str]
) -> DataFrame:
    """Return ``(stage, finished_in_run, n_rows, value_sum)`` control totals for the stages in ``value_columns``."""
    totals = [
        stages[name].rows.agg(
            F.lit(name).alias("stage"),
            F.lit(stages[name].finished_in_run).alias("finished_in_run"),
            F.count("*").alias("n_rows"),
            F.coalesce(F.sum(column), F.lit(0)).alias("value_sum"),
        )
        for name, column in value_columns.items()
    ]
    return reduce(DataFrame.union, totals)
