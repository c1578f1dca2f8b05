"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from typing import Any

from aislewise.plans.catalog import JOBS
from aislewise.session import build_session
from aislewise.sources.outputs import Outputs


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return

    job = JOBS[args.job]
    if args.command == "describe":
        print(inspect.getdoc(job))
        for name, default in _get_default_parameters(job).items():
            print(f"  --set {name}={default!r}")
        return

    try:
        parameters = parse_job_parameters(job, args.set)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    spark = build_session(args.master)
    if "output_dir" in inspect.signature(job).parameters:
        parameters["output_dir"] = args.output
    result_df = job(spark, args.input, **parameters)
    Outputs(spark, args.output, args.job).store("result", result_df).show()


def parse_job_parameters(job: Callable, overrides: Sequence[str]) -> dict[str, Any]:
    """Build a job's keyword arguments from overrides like ``clusters=6`` or, if nested, ``preparation.eps=0.9``."""
    parameters = dict(job.__kwdefaults__ or {})
    defaults = _get_default_parameters(job)
    for override in overrides:
        name, _, raw_value = override.partition("=")
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no parameter {name!r}; it takes: {', '.join(defaults) or 'none'}"
            )
        try:
            value = (
                raw_value.strip("'\"")
                if isinstance(defaults[name], str)
                else ast.literal_eval(raw_value)
            )
        except (SyntaxError, ValueError):
            raise ValueError(
                f"The value of {name} is not a Python literal: {raw_value!r}"
            ) from None
        keyword, _, field = name.partition(".")
        parameters[keyword] = (
            dataclasses.replace(parameters[keyword], **{field: value})
            if field
            else value
        )
    return parameters


def _get_default_parameters(job: Callable) -> dict[str, Any]:
    defaults = {}
    for name, default in (job.__kwdefaults__ or {}).items():
        if dataclasses.is_dataclass(default):
            defaults |= {
                f"{name}.{field}": value for field, value in vars(default).items()
            }
        elif name != "output_dir":
            defaults[name] = default
    return defaults


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="aislewise",
        description="Shopper segmentation and basket analysis on Spark.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    describe_parser = subparsers.add_parser(
        "describe", help="show what a job does and which parameters it takes"
    )
    describe_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser = subparsers.add_parser(
        "run", help="run a job and write its result to <output>/result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--input", required=True, help="the folder with the input tables"
    )
    run_parser.add_argument(
        "--output", required=True, help="the folder for the job's tables"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    run_parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    return parser
