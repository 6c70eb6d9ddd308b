"""Command-line interface. Exposes each job function as a subcommand, with its parameters as arguments."""

import argparse
import dataclasses
import inspect
import json
import logging
import types
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linktally.plans import (
    baselines,
    corpus,
    database_load,
    dataset,
    distributions,
    domains,
    embeddings,
    loads,
    reports,
    scoring,
    similarity,
    sweeps,
    training,
)
from linktally.sources import catalog, keyed_tables
from linktally.sources.schemas import CSV_WRITE
from linktally.streaming import jobs as streams

JOB_MODULES = (
    *(
        reports,
        distributions,
        domains,
        loads,
        database_load,
        streams,
        keyed_tables,
        catalog,
    ),
    *(corpus, embeddings, similarity, dataset, training, sweeps, baselines, scoring),
)

# These settings do not affect job results.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative jobs write one checkpoint per step; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Recording the Python call site of every column expression dominates planning time for wide projections.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def add_argument(
    parser: argparse.ArgumentParser, name: str, annotation: Any, default: Any
) -> None:
    """Add a job parameter to the parser: as a positional argument if it has no default, otherwise as an option."""
    if isinstance(annotation, types.UnionType):
        annotation = typing.get_args(annotation)[0]
    origin = typing.get_origin(annotation)
    if origin is Callable:
        return
    if origin is Mapping:
        # Read from a file to keep passwords out of the process list.
        spec = {
            "type": lambda path: json.loads(Path(path).read_text()),
            "help": "a JSON file",
        }
    elif origin is Sequence:
        spec = {"type": typing.get_args(annotation)[0], "nargs": "*"}
    elif annotation is bool:
        spec = {"action": argparse.BooleanOptionalAction}
    else:
        spec = {"type": instant if annotation is datetime else annotation}

    if default is inspect.Parameter.empty:
        parser.add_argument(name, **spec)
    else:
        parser.add_argument(
            "--" + name.replace("_", "-"),
            default=default,
            **{"help": "default: %(default)s", **spec},
        )


def build_parser(modules: Sequence[types.ModuleType]) -> argparse.ArgumentParser:
    """Build a subcommand for each public function that takes ``spark`` first and returns a DataFrame or stream."""
    parser = argparse.ArgumentParser(
        prog="linktally", description="Spark jobs for link-sharing and voting data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for module in modules:
        for name, job in vars(module).items():
            if (
                not inspect.isfunction(job)
                or job.__module__ != module.__name__
                or name.startswith("_")
            ):
                continue
            signature = inspect.signature(job)
            if signature.return_annotation not in (DataFrame, StreamingQuery):
                continue
            first_parameter, *parameters = signature.parameters.values()
            if first_parameter.name != "spark":
                continue

            description = inspect.getdoc(job).replace("``", "")
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=description.splitlines()[0].replace("%", "%%"),
                description=description,
                formatter_class=argparse.RawDescriptionHelpFormatter,
            )
            subparser.set_defaults(job=job)
            for parameter in parameters:
                if dataclasses.is_dataclass(parameter.default):
                    subparser.epilog = inspect.getdoc(parameter.default).replace(
                        "``", ""
                    )
                    for field in dataclasses.fields(parameter.default):
                        add_argument(
                            subparser,
                            field.name,
                            field.type,
                            getattr(parameter.default, field.name),
                        )
                else:
                    add_argument(
                        subparser,
                        parameter.name,
                        parameter.annotation,
                        parameter.default,
                    )
            if signature.return_annotation is not StreamingQuery:
                subparser.add_argument(
                    "--save",
                    help="a new folder for the result: Parquet, or CSV if it ends in .csv",
                )
    return parser


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = build_parser(modules)
    cli_args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("linktally").setLevel(logging.INFO)
    job = cli_args["job"]
    spark = (
        spark
        or SparkSession.builder.appName(job.__name__)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )

    try:
        job_kwargs = {}
        for name, parameter in inspect.signature(job).parameters.items():
            if dataclasses.is_dataclass(parameter.default):
                fields = {
                    field.name: cli_args[field.name]
                    for field in dataclasses.fields(parameter.default)
                }
                job_kwargs[name] = dataclasses.replace(parameter.default, **fields)
            elif name in cli_args:
                job_kwargs[name] = cli_args[name]
        result = job(spark, **job_kwargs)
    except (FileNotFoundError, ValueError, ArithmeticError) as error:
        parser.exit(1, f"linktally {job.__name__}: {error}\n")

    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif not cli_args["save"]:
        result.show(truncate=60)
    elif cli_args["save"].endswith(".csv"):
        result.write.options(**CSV_WRITE).csv(cli_args["save"])
    else:
        result.write.parquet(cli_args["save"])


if __name__ == "__main__":
    main()
