"""Command-line interface: `python -m footfall <command> ...`."""

from __future__ import annotations

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from footfall import queries
from footfall.jobs import end_to_end, experiments, indexing, resuming, stages
from footfall.plans.lineage import materialization_scope
from footfall.session import get_or_create_session
from footfall.settings import Settings
from footfall.sources.index import export_key_values, read_index
from footfall.sources.index_object import write_index_object
from footfall.sources.lines import FORMATS, read_lines, validation_report, write_table
from footfall.sources.ratings import parse_ratings
from footfall.sources.walks import read_walks

Command = Callable[[SparkSession, argparse.Namespace], None]


def _check_ratings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate rating files and print a report."""
    validation_report(
        parse_ratings(read_lines(spark, args.ratings, numbered=True)), args.strict
    ).orderBy("verdict").show()


def _build_graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the training graph and validation pairs from rating files."""
    stages.graph_stage(spark, args.ratings, args.output, args.settings, args.format)


def _generate_walks(spark: SparkSession, args: argparse.Namespace) -> None:
    """Generate a corpus of random walks from a graph."""
    stages.walk_stage(spark, args.graph, args.output, args.settings, args.format)


def _build_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train embeddings on a corpus, compute metrics and build the index."""
    stages.index_stage(
        spark, args.walks, args.pairs, args.output, args.settings, args.format
    )


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all three stages on rating files, resuming an interrupted run."""
    end_to_end.ratings_to_recommendations(
        spark, args.ratings, args.output, args.settings, args.format, args.pairs
    )


def _rebuild_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the production index from a full Parquet rating history."""
    end_to_end.history_to_index(spark, args.history, args.output, args.settings)


def _resume_training(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume training a saved model on additional walks."""
    resuming.resume_training(
        args.model, read_walks(spark, args.walks, args.format), args.output
    )


def _backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train on one year of a Parquet rating history and evaluate the recommendations on the other years."""
    experiments.year_backtest(spark, args.history, args.output, args.settings)


def _answer_requests(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up a Parquet table of (item, k) requests in a published index."""
    indexing.answer_requests(
        spark.read.parquet(args.requests), args.index, args.output, args.multiline
    )


def _export_index(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a published index as bulk-load commands for a key-value store."""
    export_key_values(
        read_index(spark, args.index, multiline=args.multiline),
        args.output,
        args.key_prefix,
    )


def _export_json_bundle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a published index to one file, as a single JSON object mapping items to recommendation lists."""
    write_index_object(
        read_index(spark, args.index, multiline=args.multiline), args.output
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined job or report on a directory of tables and write the result as Parquet."""
    write_table(
        queries.get_query_registry()[args.name](spark, args.tables), args.output
    )


def _read_settings(path: str) -> Settings:
    try:
        return Settings().updated(tomllib.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


_OPTIONS = {
    "name": {
        "choices": sorted(queries.get_query_registry()),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--settings": {
        "type": _read_settings,
        "default": Settings(),
        "metavar": "FILE",
        "help": "settings as TOML",
    },
    "--format": {
        "choices": FORMATS,
        "default": "text",
        "help": "format of the files between stages",
    },
    "--pairs": {"help": "validation pairs to evaluate on"},
    "--strict": {"action": "store_true", "help": "fail on any malformed line"},
    "--multiline": {
        "action": "store_true",
        "help": "each index file is one JSON object, however large or indented",
    },
    "--key-prefix": {"default": "", "help": "text to put before every key"},
}

_COMMANDS: dict[str, tuple[Command, list[str]]] = {
    "check": (_check_ratings, ["ratings", "--strict"]),
    "graph": (_build_graph, ["ratings", "output", "--settings", "--format"]),
    "walk": (_generate_walks, ["graph", "output", "--settings", "--format"]),
    "index": (_build_index, ["walks", "output", "--pairs", "--settings", "--format"]),
    "run": (_run_pipeline, ["ratings", "output", "--pairs", "--settings", "--format"]),
    "rebuild": (_rebuild_index, ["history", "output", "--settings"]),
    "resume": (_resume_training, ["model", "walks", "output", "--format"]),
    "backtest": (_backtest, ["history", "output", "--settings"]),
    "answer": (_answer_requests, ["index", "requests", "output", "--multiline"]),
    "export": (_export_index, ["index", "output", "--key-prefix", "--multiline"]),
    "bundle": (_export_json_bundle, ["index", "output", "--multiline"]),
    "query": (_run_query, ["name", "tables", "output"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = argparse.ArgumentParser(
        prog="footfall", description="Item-to-item recommendations on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(argument, **_OPTIONS.get(argument, {}))
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    with materialization_scope():
        args.command(get_or_create_session(), args)
