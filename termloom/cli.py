"""Command-line interface for the file-based batch jobs."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from termloom.plans.common_words import run_common_words
from termloom.plans.search import (
    ASCII,
    UNICODE,
    Corpus,
    run_indexing,
    run_lookup,
    run_search,
    run_search_in_stages,
)
from termloom.session import build_session
from termloom.sources.folders import read_folder, read_text

# Decompressed inputs are passed to jobs as DataFrames. A resumed run identifies them by this label and their files.
DECOMPRESSED_FILES_LABEL = "unpacked files"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 2 for a usage error and 1 for invalid paths or input."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"termloom {args.job}")
    try:
        args.run(spark, args)
    except (OSError, ValueError) as error:
        print(f"termloom {args.job}: {error}", file=sys.stderr)
        return 1
    return 0


def _run_common_words_job(spark: SparkSession, args: argparse.Namespace) -> None:
    paths = (args.input1, args.input2)
    inputs = (
        [read_text(spark, path, decompress=True) for path in paths]
        if args.decompress
        else paths
    )
    options = {
        "work_dir": args.work_dir,
        "single_file": args.single_file,
        "input_id": DECOMPRESSED_FILES_LABEL,
    }
    run_common_words(spark, *inputs, args.stop_words, args.output, **options)


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    inputs = (
        spark,
        _resolve_corpus(spark, args),
        args.stop_words,
        args.query,
        args.output,
    )
    options = {"dialect": args.dialect, "n": args.top, "single_file": args.single_file}
    if args.work_dir:
        run_search_in_stages(
            *inputs, args.work_dir, **options, input_id=DECOMPRESSED_FILES_LABEL
        )
    else:
        run_search(*inputs, **options)


def _index(spark: SparkSession, args: argparse.Namespace) -> None:
    run_indexing(
        spark,
        _resolve_corpus(spark, args),
        args.stop_words,
        args.index,
        dialect=args.dialect,
    )


def _run_lookup_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"dialect": args.dialect, "n": args.top, "single_file": args.single_file}
    run_lookup(spark, args.index, args.query, args.output, **options)


def _resolve_corpus(spark: SparkSession, args: argparse.Namespace) -> Corpus | str:
    return (
        Corpus(*read_folder(spark, args.folder, decompress=True))
        if args.decompress
        else args.folder
    )


ARGUMENTS = {
    "input1": {"help": "a text file or a folder of them"},
    "input2": {"help": "a text file or a folder of them"},
    "folder": {"help": "a folder with one document per file"},
    "index": {"help": "the folder of a stored index"},
    "output": {"help": "where to write the ranking; it must not exist"},
    "--stop-words": {
        "required": True,
        "metavar": "FILE",
        "help": "the words to leave out, one per line",
    },
    "--query": {
        "required": True,
        "metavar": "FILE",
        "help": "the words to look for, one per line",
    },
    "--top": {"type": int, "metavar": "N", "help": "write only the N best documents"},
    "--work-dir": {
        "metavar": "FOLDER",
        "help": "keep each stage here, and reuse those that an earlier run finished",
    },
    "--parts": {
        "dest": "single_file",
        "action": "store_false",
        "help": "write a folder of ordered part files",
    },
    "--decompress": {
        "action": "store_true",
        "help": "unpack texts that end in .gz, .bz2, .zst or the like",
    },
    "--ascii": {
        "dest": "dialect",
        "action": "store_const",
        "const": ASCII,
        "default": UNICODE,
        "help": "split at ASCII symbols, read space-separated word lists and write (score,file) lines",
    },
}

JOBS = {
    "common-words": (
        _run_common_words_job,
        "rank the words that two inputs share",
        (
            "input1",
            "input2",
            "output",
            "--stop-words",
            "--work-dir",
            "--parts",
            "--decompress",
        ),
    ),
    "search": (
        _search,
        "rank a folder's documents against a query",
        (
            "folder",
            "output",
            "--stop-words",
            "--query",
            "--top",
            "--ascii",
            "--work-dir",
            "--parts",
            "--decompress",
        ),
    ),
    "index": (
        _index,
        "store a folder's TF-IDF index for many searches",
        ("folder", "index", "--stop-words", "--ascii", "--decompress"),
    ),
    "lookup": (
        _run_lookup_job,
        "rank the documents of a stored index against a query",
        ("index", "output", "--query", "--top", "--ascii", "--parts"),
    ),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termloom", description="Common words and TF-IDF search on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (handler, description, arguments) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **ARGUMENTS[argument])
    return parser
