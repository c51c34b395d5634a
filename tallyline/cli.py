"""Command-line interface: ``python -m tallyline list`` and ``python -m tallyline run JOB ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from tallyline.jobs import Job, discover_jobs
from tallyline.session import build_session
from tallyline.settings import DEFAULTS, Settings
from tallyline.sources.inputs import CsvFolder, Database, Frames, InputError, Source
from tallyline.streaming.feed import StreamConfig
from tallyline.streaming.file_ingest import ingest_order_files

# Parsers for job-specific parameters, keyed by type annotation.
_CONVERTERS = {
    "int": int,
    "float": float,
    "bool": json.loads,
    "date | None": date.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return its exit code."""
    jobs = {**discover_jobs(), "ingest_order_files": ingest_order_files}
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in jobs.items():
            print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    if args.job not in jobs:
        parser.error(f"there is no job {args.job}; the list command shows them all")
    job = jobs[args.job]
    try:
        database = (
            Database(**json.loads(args.database.read_text())) if args.database else None
        )
        source = _source(args, database)
        settings = _build_settings(args)
        kwargs = _build_job_kwargs(job, args, database)
    except (OSError, TypeError, ValueError) as exc:
        parser.error(str(exc))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyline").setLevel(logging.INFO)
    try:
        result_df = job(build_session(args.master), source, settings, **kwargs)
    except InputError as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.show, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallyline", description="Sales attribution and reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run = subparsers.add_parser("run", help="run one job")
    run.add_argument("job", help="the job's name, such as daily_run")
    run.add_argument(
        "--input", required=True, help="folder that holds the input tables"
    )
    run.add_argument("--input-format", choices=("parquet", "csv"), default="parquet")
    run.add_argument(
        "--output", help="folder for the files and tables that the job keeps"
    )
    run.add_argument(
        "--typed-dir",
        metavar="PATH",
        help="start from the lines that typed_orders stored there",
    )
    run.add_argument(
        "--run-date", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    run.add_argument(
        "--platforms", nargs="+", default=DEFAULTS.platforms, metavar="NAME"
    )
    run.add_argument(
        "--ebay-sites", nargs="+", type=_parse_key_value, metavar="SITE=OWNER_COLUMN"
    )
    run.add_argument(
        "--excluded-skus", nargs="*", default=DEFAULTS.excluded_skus, metavar="SKU"
    )
    run.add_argument(
        "--strict", action="store_true", help="stop at an unreadable number or time"
    )
    run.add_argument(
        "--database",
        type=Path,
        metavar="FILE",
        help="JSON file with the fields of a Database",
    )
    run.add_argument(
        "--from-database",
        nargs="+",
        default=(),
        metavar="TABLE",
        help="inputs to read from there",
    )
    run.add_argument(
        "--to-database", action="store_true", help="keep the statement table there"
    )
    run.add_argument(
        "--poll-every",
        metavar="INTERVAL",
        help='keep a stream running, such as "1 minute"',
    )
    run.add_argument(
        "--set",
        nargs="+",
        type=_parse_key_value,
        default=(),
        metavar="NAME=VALUE",
        help="the job's own parameters",
    )
    run.add_argument("--master", help="Spark master; leave out under spark-submit")
    run.add_argument(
        "--save", metavar="PATH", help="write the job's result to a new Parquet folder"
    )
    run.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="otherwise print this many of its rows",
    )
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, _, value = text.partition("=")
    if not name or not value:
        raise argparse.ArgumentTypeError(f"{text} is not of the form NAME=VALUE")
    return name, value


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        run_date=args.run_date,
        platforms=tuple(args.platforms),
        site_owner_columns=dict(args.ebay_sites or DEFAULTS.site_owner_columns),
        excluded_skus=tuple(args.excluded_skus),
        strict=args.strict,
        output_dir=args.output,
        typed_dir=args.typed_dir,
    )


def _source(args: argparse.Namespace, database: Database | None) -> Source:
    if database is None and (args.from_database or args.to_database):
        raise ValueError("--from-database and --to-database need --database")
    if args.job == "ingest_order_files":
        return args.input
    file_source = CsvFolder(args.input) if args.input_format == "csv" else args.input
    return Frames(dict.fromkeys(args.from_database, database), otherwise=file_source)


def _build_job_kwargs(
    job: Job, args: argparse.Namespace, database: Database | None
) -> dict[str, object]:
    signature = inspect.getfullargspec(job)
    param_types = {name: signature.annotations[name] for name in signature.kwonlyargs}
    kwargs = {
        name: _CONVERTERS.get(param_types.get(name), str)(value)
        for name, value in args.set
    }
    if args.to_database:
        kwargs["database"] = database
    if args.poll_every:
        kwargs["feed"] = StreamConfig(poll_every=args.poll_every)
    if unknown_params := kwargs.keys() - param_types.keys():
        raise ValueError(
            f"job {args.job} takes no {' or '.join(sorted(unknown_params))}"
        )
    return kwargs
