"""Command-line interface: fetch the fire history, run the study, export it, or run a single job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cinderband import errors
from cinderband.config import DISTANCE_BANDS_M, STUDY_STATE
from cinderband.plans import (
    address_quality,
    exports,
    fire_record,
    history,
    land,
    maps,
    people,
    predictions,
    proximity,
    published_files,
    releases,
    staged,
    stages,
    stored,
    updates,
)
from cinderband.session import build_session
from cinderband.sources.feature_service import RestService, scan_service
from cinderband.sources.geoparquet import write_table
from cinderband.sources.inputs import Source
from cinderband.streaming import replays

_JOB_MODULES = (
    staged,
    stored,
    exports,
    fire_record,
    address_quality,
    proximity,
    people,
    history,
    land,
    maps,
    updates,
    releases,
    replays,
    predictions,
    published_files,
)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions that build a DataFrame from ``(spark, folder)``, by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_job_params = list(signature.parameters)[:2] == ["spark", "folder"]
    is_public = not function.__name__.startswith("_")
    return is_public and has_job_params and signature.return_annotation is DataFrame


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in available_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _fetch(options: argparse.Namespace) -> None:
    store = updates.open_fire_store(build_session(), f"{options.inputs}/fire_parts")
    fires_df = scan_service(
        RestService(options.url), store, connections=options.connections
    )
    write_table(fires_df, f"{options.inputs}/fire_history.parquet")


def _build_source(options: argparse.Namespace, **kwargs: str) -> Source:
    return Source(options.inputs, dict(options.input), **kwargs)


def _run(options: argparse.Namespace) -> None:
    settings = {name: getattr(options, name) for name in ("stages", "resume", "bands")}
    source = _build_source(options, state=options.state)
    stages.run_study(build_session(), source, options.output, **settings)


def _export(options: argparse.Namespace) -> None:
    run = stages.load_finished_run(
        build_session(), _build_source(options), options.output
    )
    if options.kind == "gis":
        exports.export_gis(run)
        return
    exports.export_web(run)
    if options.single_files:
        exports.write_single_files(run.store, options.single_files)


def _ask(options: argparse.Namespace) -> None:
    source = _build_source(options, state=options.state, stored=options.stored)
    result_df = available_jobs()[options.job](build_session(), source)
    if options.save:
        write_table(result_df, options.save)
    else:
        result_df.show(options.rows, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cinderband", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, action: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.set_defaults(action=action)
        return subparser

    fetch = add_command(
        "fetch", _fetch, "download the fire record, or continue a download"
    )
    fetch.add_argument("url", help="the URL of the feature layer")
    fetch.add_argument("--connections", type=int, default=8)

    run = add_command(
        "run", _run, "run the stages of the study and print their reports"
    )
    run.add_argument(
        "--stages", nargs="+", choices=stages.STAGES, default=list(stages.STAGES)
    )
    run.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    run.add_argument(
        "--bands",
        nargs="+",
        type=int,
        default=DISTANCE_BANDS_M,
        help="distances in metres",
    )
    run.add_argument("--state", default=STUDY_STATE)

    export = add_command(
        "export", _export, "write the web map or the GIS layers of a finished study"
    )
    export.add_argument("kind", choices=["web", "gis"])
    export.add_argument(
        "--single-files", help="also join the web map into files in this folder"
    )

    ask = add_command(
        "ask", _ask, "answer one question, from the inputs or from a stored study"
    )
    ask.add_argument(
        "job", choices=available_jobs(), metavar="job", help="a name that 'jobs' lists"
    )
    ask.add_argument(
        "--stored", help="answer from the tables of the study in this folder"
    )
    ask.add_argument("--state", default=STUDY_STATE, help="a stored study has its own")
    ask.add_argument("--save", help="write the whole answer to this Parquet folder")
    ask.add_argument("--rows", type=int, default=50, help="rows to print otherwise")

    add_command("jobs", _list_jobs, "list the questions")
    for command_parser in (fetch, run, export):
        command_parser.add_argument("inputs", help="the folder of raw inputs")
    ask.add_argument("inputs", nargs="?", help="the folder of raw inputs")
    for command_parser in (run, export, ask):
        command_parser.add_argument(
            "--input",
            nargs=2,
            action="append",
            default=[],
            metavar=("NAME", "PATH"),
            help="read one input from this file, folder or glob instead",
        )
    for command_parser in (run, export):
        command_parser.add_argument("output", help="the folder of the study's tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On a ``JobError``, exit with its message instead of a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cinderband").setLevel(logging.INFO)
    try:
        options.action(options)
    except errors.JobError as error:
        raise SystemExit(f"cinderband: {error}") from error
