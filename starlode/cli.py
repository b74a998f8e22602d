"""Command-line interface: ``python -m starlode JOB DATA_DIR OUTPUT_DIR [options]``.

Options are generated from each job's keyword-only parameters, which keeps the CLI and the Python API in sync.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import UnionType

from starlode.jobs import Jobs, all_jobs
from starlode.session import build_session, configure_shuffle_partitions
from starlode.sources import files
from starlode.sources.sinks import output_folder, write_table

MAX_DISPLAY_ROWS = 20


def _get_parameter_specs(target: Callable) -> dict[str, tuple[type, object]]:
    """Return the type and default of each keyword-only parameter of a job, or each field of a config dataclass."""
    type_hints = typing.get_type_hints(target)
    return {
        name: (type_hints[name], parameter.default)
        for name, parameter in inspect.signature(target).parameters.items()
        if parameter.kind is parameter.KEYWORD_ONLY or dataclasses.is_dataclass(target)
    }


def _add_options(parser: argparse.ArgumentParser, target: Callable) -> None:
    for name, (param_type, default) in _get_parameter_specs(target).items():
        if dataclasses.is_dataclass(param_type):
            _add_options(parser, param_type)
            continue
        is_sequence = typing.get_origin(param_type) is Sequence
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=(
                typing.get_args(param_type)[0]
                if is_sequence or isinstance(param_type, UnionType)
                else param_type
            ),
            nargs="*" if is_sequence else None,
            default=default,
            required=default is inspect.Parameter.empty,
            help=(
                "required"
                if default is inspect.Parameter.empty
                else "default: %(default)s"
            ),
        )


def _build_kwargs(target: Callable, args: argparse.Namespace) -> dict[str, object]:
    return {
        name: (
            param_type(**_build_kwargs(param_type, args))
            if dataclasses.is_dataclass(param_type)
            else getattr(args, name)
        )
        for name, (param_type, _) in _get_parameter_specs(target).items()
    }


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starlode", description="Mine review data on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in sorted((jobs or all_jobs()).items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "output_dir", help="folder for the result and the job's other outputs"
        )
        _add_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    """Run one job, save its result as ``results/<job>.parquet``, and show the first rows."""
    jobs = jobs or all_jobs()
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starlode").setLevel(logging.INFO)

    job = jobs[args.job]
    spark = build_session(f"starlode {args.job}")
    job_kwargs = _build_kwargs(job, args)
    configure_shuffle_partitions(spark, files.total_bytes(spark, args.data_dir))
    try:
        output_dir = output_folder(spark, args.output_dir, args.data_dir)
        if "output_dir" in inspect.signature(job).parameters:
            job_kwargs["output_dir"] = output_dir
        result = job(spark, args.data_dir, **job_kwargs)
    except (FileNotFoundError, ValueError) as exc:
        parser.exit(1, f"{args.job}: {exc}\n")
    write_table(result, f"{output_dir}/results", args.job).show(MAX_DISPLAY_ROWS)
