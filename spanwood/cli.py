"""Spanning-forest jobs on Spark. Reports go to standard output, progress to standard error."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from spanwood.graph import GraphFormatError
from spanwood.jobs import conversion, forests, rewrites
from spanwood.jobs.resumable import ResumableForest
from spanwood.operators.fragments import collect_round_metrics
from spanwood.plans.latency import LOW_LATENCY_CONF
from spanwood.queries import QUERIES
from spanwood.sources import files
from spanwood.sources.graph_folder import read_graph
from spanwood.sources.versioned import VersionedTable
from spanwood.streaming.adjacency import AdjacencyIngest
from spanwood.streaming.base import read_file_stream
from spanwood.streaming.components import GrowingComponents
from spanwood.streaming.forests import GrowingForest, MaintainedForest
from spanwood.streaming.monitors import HourlyChanges, LightestOffers

Arguments = argparse.Namespace

STREAMING_JOBS = {
    "adjacency": AdjacencyIngest,
    "growing-forest": GrowingForest,
    "maintained-forest": MaintainedForest,
    "components": GrowingComponents,
    "hourly-changes": HourlyChanges,
    "lightest-offers": LightestOffers,
}

PATH_ARGUMENT_HELP = {
    "source": "an adjacency text file, or a folder with one file or subfolder per graph",
    "graph": "a graph folder, with the Parquet tables 'vertices' and 'edges'",
    "tables": "a folder of Parquet tables, each named <table>.parquet",
    "retired": "a Parquet table with the column 'uid'",
    "inbox": "a folder in which Parquet files arrive",
    "progress": "a durable folder for the saved steps",
    "state": "the folder with the stream's tables and its progress",
    "output": "the folder to write",
}


def convert(spark: SparkSession, args: Arguments) -> None:
    """Convert adjacency text to one graph folder per graph."""
    _print_json(
        {
            "graphs": conversion.convert_adjacency(
                spark, args.source, args.output, args.replace
            )
        }
    )


def export(spark: SparkSession, args: Arguments) -> None:
    """Write a graph as adjacency text."""
    conversion.export_adjacency(
        read_graph(spark, args.graph), args.output, args.replace
    )


def report(spark: SparkSession, args: Arguments) -> None:
    """Count a graph, weigh its minimum spanning forest, and time each stage and round."""
    _print_json(asdict(forests.report_forest(spark, args.graph)))


def rounds(spark: SparkSession, args: Arguments) -> None:
    """Report the edges chosen, what is left and the time taken in every contraction round."""
    for row in collect_round_metrics(read_graph(spark, args.graph)).collect():
        _print_json(row.asDict())


def forest(spark: SparkSession, args: Arguments) -> None:
    """Write the minimum spanning forest as a graph, weigh it, and time each round."""
    _print_json(
        asdict(
            forests.write_stored_forest(spark, args.graph, args.output, args.replace)
        )
    )


def resume(spark: SparkSession, args: Arguments) -> None:
    """Write the forest's edges in saved steps; the same command goes on after an interruption."""
    job = ResumableForest(
        read_graph(spark, args.graph).edges, args.progress, args.output
    )
    _print_json({"published": job.run(args.max_steps)})


def validate(spark: SparkSession, args: Arguments) -> None:
    """Write the clean graph, and quarantine the edge rows that cannot be used."""
    counts = rewrites.validate(read_graph(spark, args.graph), args.output, args.replace)
    _print_json({"quarantined": counts})


def symmetrize(spark: SparkSession, args: Arguments) -> None:
    """Write the graph with every link once in each direction."""
    rewrites.symmetrize(read_graph(spark, args.graph), args.output, args.replace)


def halve(spark: SparkSession, args: Arguments) -> None:
    """Write the graph with only its rows towards a larger id, and count the links that suffer."""
    _print_json(asdict(rewrites.halve(spark, args.graph, args.output, args.replace)))


def coarsen(spark: SparkSession, args: Arguments) -> None:
    """Write the graph that is left when every vertex merges along its lightest edge."""
    rewrites.coarsen(read_graph(spark, args.graph), args.output, args.replace)


def largest(spark: SparkSession, args: Arguments) -> None:
    """Write the largest connected component as a graph numbered from 0."""
    edges = read_graph(spark, args.graph).edges
    rewrites.extract_largest_component(edges, args.output, args.replace)


def retire(spark: SparkSession, args: Arguments) -> None:
    """Write the edge table without the rows whose uid is retired."""
    edges = read_graph(spark, args.graph).edges
    retired = spark.read.parquet(args.retired)
    rewrites.retire_edges(edges, retired, args.output, args.replace)


def stream(spark: SparkSession, args: Arguments) -> None:
    """Fold arriving files into stored tables, going on from where the last run stopped."""
    job = STREAMING_JOBS[args.job](spark, args.state)
    if args.graph:
        job.begin_with(read_graph(spark, args.graph).edges)
    if args.every:
        arrivals = read_file_stream(
            spark, args.inbox, job.input_schema, args.batch_bytes
        )
        job.start(arrivals, processingTime=args.every).awaitTermination()
    else:
        job.catch_up(args.inbox, args.batch_bytes)


def snapshot(spark: SparkSession, args: Arguments) -> None:
    """Write a stream's current result as plain Parquet."""
    with files.publishing(spark, args.output, args.replace) as draft:
        STREAMING_JOBS[args.job](spark, args.state).result().write.parquet(draft)


def outdated(spark: SparkSession, args: Arguments) -> None:
    """List the folders of a stopped stream that no recent version needs, so they can be removed."""
    for name in files.list_children(spark, args.state):
        for path in VersionedTable(
            spark, f"{args.state}/{name}", schema=""
        ).outdated_parts():
            _print_json({"outdated": path})


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made analysis and write its result as Parquet."""
    with files.publishing(spark, args.output, args.replace) as draft:
        QUERIES[args.name](spark, args.tables).write.parquet(draft)


def build_parser() -> argparse.ArgumentParser:
    """One subcommand per job, described by the docstring of its function."""
    parser = argparse.ArgumentParser(prog="spanwood", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(run: Callable, *paths: str, **choices: dict) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for name, options in choices.items():
            command.add_argument(
                name, choices=options, metavar=name, help=", ".join(options)
            )
        for path in paths:
            command.add_argument(path, help=PATH_ARGUMENT_HELP[path])
        return command

    add(report, "graph")
    add(rounds, "graph")
    add(outdated, "state")
    writers = [add(convert, "source", "output")]
    for rewrite in (forest, validate, symmetrize, halve, coarsen, largest, export):
        writers.append(add(rewrite, "graph", "output"))
    writers.append(add(retire, "graph", "retired", "output"))
    writers.append(add(query, "tables", "output", name=QUERIES))
    writers.append(add(snapshot, "state", "output", job=STREAMING_JOBS))
    for command in writers:
        command.add_argument(
            "--replace", action="store_true", help="set an old output aside"
        )

    resuming = add(resume, "graph", "progress", "output")
    resuming.add_argument(
        "--max-steps", type=int, help="stop after saving this many steps"
    )
    streaming = add(stream, "inbox", "state", job=STREAMING_JOBS)
    streaming.add_argument(
        "--graph", help="the graph folder that maintained-forest starts from"
    )
    streaming.add_argument(
        "--every", help="keep running, with a batch every, say, '5 minutes'"
    )
    streaming.add_argument("--batch-bytes", type=int, help="the most input per batch")
    commands.add_parser("queries", help="List the ready-made analyses.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command line and return its exit status."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, function in QUERIES.items():
            print(f"{name}: {function.__doc__.splitlines()[0]}")
        return 0
    if (
        args.command == "stream"
        and args.graph
        and STREAMING_JOBS[args.job] is not MaintainedForest
    ):
        parser.error("only maintained-forest starts from a --graph")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spanwood").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"spanwood {args.command}").config(
        map=LOW_LATENCY_CONF
    )
    spark = builder.config("spark.ui.enabled", args.ui).getOrCreate()
    try:
        args.run(spark, args)
    except (GraphFormatError, FileExistsError) as error:
        print(f"spanwood: {error}", file=sys.stderr)
        return 1
    return 0


def _print_json(record: dict) -> None:
    print(json.dumps(record))
