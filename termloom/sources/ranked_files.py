"""Read and write rankings as headerless text in rank order.

Executors format and write the lines in parallel, as part files whose names sort in rank order.
By default the parts are then concatenated into one file; ``single_file=False`` leaves them in a folder,
which suits results too large for a single file. Output is staged and only published once complete.
Writing fails if the path already exists or a value contains a line break.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termloom.sources.filesystem import Location, PathLike
from termloom.sources.folders import read_text
from termloom.sources.rankings import SortOrder, Ranking

PLAIN_TEXT_WRITE_OPTIONS = {"compression": "none", "maxRecordsPerFile": 0}

# A Ranking is written in its stored order. A DataFrame is sorted by its ``rank`` column first.
Ranked = Ranking | DataFrame


def write_ranked_tsv(
    ranked: Ranked, path: PathLike, by: str, label: str, single_file: bool = True
) -> None:
    """Write ``by<TAB>label`` lines in rank order."""
    _write_ranked(ranked, path, _concat_fields("\t", by, label), single_file)


def write_ranked_tuples(
    ranked: Ranked, path: PathLike, by: str, label: str, single_file: bool = True
) -> None:
    """Write ``(by,label)`` lines in rank order."""
    _write_ranked(
        ranked,
        path,
        F.concat(F.lit("("), _concat_fields(",", by, label), F.lit(")")),
        single_file,
    )


def read_ranked_tsv(
    spark: SparkSession, path: PathLike, by: str, label: str
) -> DataFrame:
    """Parse the output of ``write_ranked_tsv`` into ``(by, label)`` string columns."""
    return _parse_lines(read_text(spark, path), r"(?s)([^\t]*)\t(.*)", by, label)


def read_ranked_tuples(
    spark: SparkSession, path: PathLike, by: str, label: str
) -> DataFrame:
    """Parse the output of ``write_ranked_tuples`` into ``(by, label)`` string columns."""
    return _parse_lines(read_text(spark, path), r"(?s)\(([^,]*),(.*)\)", by, label)


def write_lines(
    df: DataFrame,
    path: PathLike,
    line: Column,
    order: SortOrder,
    single_file: bool = True,
) -> None:
    """Write one ``line`` per row in the given order."""

    def write_parts(folder: Location) -> list[Location]:
        df.orderBy(*order).select(_validate_single_line(line)).write.options(
            **PLAIN_TEXT_WRITE_OPTIONS
        ).text(str(folder))
        part_names = sorted(
            folder.child_names("part-*"), key=lambda name: int(name.split("-")[1])
        )
        return [folder / name for name in part_names]

    _write_and_commit(write_parts, Location(df.sparkSession, path), single_file)


def _write_ranked(
    ranked: Ranked, path: PathLike, line: Column, single_file: bool
) -> None:
    if isinstance(ranked, DataFrame):
        write_lines(ranked, path, line, ["rank"], single_file)
        return
    sorted_runs = ranked.runs.sortWithinPartitions("run", "rank").select(
        "run", _validate_single_line(line)
    )

    def write_parts(folder: Location) -> list[Location]:
        sorted_runs.write.partitionBy("run").options(**PLAIN_TEXT_WRITE_OPTIONS).text(
            str(folder)
        )
        run_folders = [folder / name for name in folder.child_names("run=*")]
        return [
            run_folder / name
            for run_folder in run_folders
            for name in run_folder.child_names("part-*")
        ]

    _write_and_commit(
        write_parts, Location(sorted_runs.sparkSession, path), single_file
    )


def _write_and_commit(
    write_parts: Callable[[Location], list[Location]],
    target: Location,
    single_file: bool,
) -> None:
    """Run ``write_parts`` in a hidden staging folder, then commit the parts to ``target`` in the order returned."""
    with target.require_absent().parent.temporary_folder(".unfinished") as staging:
        parts = write_parts(staging / "parts")
        staged_output = staging / "whole"
        if single_file:
            staged_output.fill_from([part for part in parts if part.usage().n_bytes])
        else:
            staged_output.make_folder()
            for i, part in enumerate(parts):
                part.move_to(staged_output / f"part-{i:08d}.txt")
        staged_output.move_to(target)


def _validate_single_line(line: Column) -> Column:
    error = F.raise_error(
        F.concat(F.lit("a line of output cannot hold a line end: "), line)
    )
    return F.when(line.rlike(r"[\r\n]"), error).otherwise(line).alias("line")


def _concat_fields(separator: str, *columns: str) -> Column:
    return F.concat_ws(separator, *(F.col(column).cast("string") for column in columns))


def _parse_lines(lines: DataFrame, pattern: str, *columns: str) -> DataFrame:
    return lines.select(
        [
            F.regexp_extract("text", pattern, group).alias(name)
            for group, name in enumerate(columns, 1)
        ]
    )
