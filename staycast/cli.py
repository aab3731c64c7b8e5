"""Run any job from the command line. A job's parameters become its options."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from typing import Any

from staycast.jobs import Job, discover_jobs
from staycast.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the job specified in `argv`, and show its result or write it as Parquet."""
    args = _build_parser(jobs or discover_jobs()).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staycast").setLevel(logging.INFO)
    job_kwargs = {
        p.name: _resolve_argument(p, args) for p in _get_job_parameters(args.job)
    }
    spark = build_session(args.master, dict(pair.split("=", 1) for pair in args.conf))
    result = args.job(spark, args.data_dir, **job_kwargs)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staycast", description=__doc__)
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder that holds <table>.parquet")
        subparser.add_argument(
            "--result", help="new folder for the result, instead of showing it"
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--conf", action="append", default=[], metavar="KEY=VALUE"
        )
        for parameter in _get_job_parameters(job):
            _add_option(subparser, parameter.name, parameter.default)
    return parser


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    flag = f"--{name.replace('_', '-')}"
    if dataclasses.is_dataclass(default):
        for field, value in dataclasses.asdict(default).items():
            _add_option(parser, field, value)
    elif default is inspect.Parameter.empty or default is None:
        parser.add_argument(flag, required=default is not None)
    else:
        is_tuple = isinstance(default, tuple)
        parser.add_argument(
            flag,
            type=type(default[0] if is_tuple else default),
            nargs="+" if is_tuple else None,
            default=default,
            help="default: %(default)s",
        )


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    if dataclasses.is_dataclass(parameter.default):
        values = {
            field: getattr(args, field)
            for field in dataclasses.asdict(parameter.default)
        }
        return dataclasses.replace(parameter.default, **values)
    return getattr(args, parameter.name)
