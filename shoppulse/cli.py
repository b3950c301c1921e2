"""Command-line interface: ``python -m shoppulse <job> --input <folder> --output <folder> [options]``.

Each job's keyword-only parameters become CLI options, and the first line of its docstring is the help text.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from shoppulse.jobs.registry import JOBS, Job, is_streaming
from shoppulse.plans.explain import get_plan_text
from shoppulse.session import build_session, default_settings, local_defaults
from shoppulse.streaming.job import StreamOptions


def _settings(job: Job) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_job_argument(
    parser: argparse.ArgumentParser, param: inspect.Parameter
) -> None:
    flag = "--" + param.name.replace("_", "-")
    default = param.default
    if default is param.empty:
        parser.add_argument(flag, required=True)
    elif default is None:
        parser.add_argument(flag)
    elif isinstance(default, bool):
        parser.add_argument(flag, action="store_true")
    elif isinstance(default, tuple):
        parser.add_argument(
            flag, nargs="+", default=default, help=f"default: {' '.join(default)}"
        )
    else:
        parser.add_argument(
            flag,
            type=type(default),
            default=default,
            help=f"default: {default}".replace("%", "%%"),
        )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoppulse", description="Run one job over the shop's logs."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in sorted(JOBS.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--input", required=True, help="the folder that holds the logs"
        )
        subparser.add_argument(
            "--output",
            help="the job's own folder; without it, the first rows are printed",
        )
        subparser.add_argument(
            "--show",
            type=int,
            metavar="ROWS",
            help="print this many rows of the result",
        )
        subparser.add_argument(
            "--explain", action="store_true", help="print the plans of the result"
        )
        subparser.add_argument(
            "--hive", action="store_true", help="use the Hive metastore as the catalog"
        )
        if is_streaming(job):
            subparser.add_argument(
                "--files-per-batch",
                type=int,
                help="at most this many files per micro-batch",
            )
            subparser.add_argument(
                "--interval",
                help="keep running and look for input this often, as in '30 seconds'",
            )
            subparser.add_argument(
                "--end-of-input",
                action="store_true",
                help="emit what still waits for event time",
            )
            subparser.add_argument(
                "--start",
                default="earliest",
                help="a topic's first position: earliest or latest",
            )
            subparser.add_argument(
                "--messages-per-batch",
                type=int,
                help="at most this many Kafka messages per batch",
            )
            subparser.add_argument(
                "--consumer-settings",
                nargs="+",
                default=(),
                metavar="NAME=VALUE",
                help="for Kafka",
            )
        for param in _settings(job):
            _add_job_argument(subparser, param)
    return parser


def _print_result(result: DataFrame, args: argparse.Namespace) -> None:
    if args.explain:
        print(get_plan_text(result))
    if args.show is not None:
        result.show(args.show, truncate=False)
    elif args.output is None and not args.explain:
        result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    job = JOBS[args.job]
    job_kwargs = {param.name: getattr(args, param.name) for param in _settings(job)}
    if is_streaming(job):
        job_kwargs["options"] = StreamOptions(
            *(getattr(args, field.name) for field in fields(StreamOptions))
        )

    spark = build_session(f"shoppulse {args.job}", hive=args.hive)
    with default_settings(spark, local_defaults(spark)):
        _print_result(job(spark, args.input, args.output, **job_kwargs), args)
