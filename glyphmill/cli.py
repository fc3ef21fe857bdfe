"""Command-line interface: ``python -m glyphmill JOB DATA_DIR [--option VALUE ...]``.

Every job is a subcommand, and its keyword arguments are the options.
"""

import argparse
import inspect
import sys
import types
import typing
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from glyphmill.plans import (
    enlargement,
    evaluation,
    export,
    file_training,
    files,
    preparation,
    run_models,
    scalability,
    shard_reports,
    submitted_runs,
    table_training,
)
from glyphmill.session import build_session
from glyphmill.sources.tables import write_table
from glyphmill.streaming import file_feed, image_feed, weight_feed

JOB_MODULES = [
    file_training,
    submitted_runs,
    table_training,
    scalability,
    enlargement,
    files,
    export,
    preparation,
    evaluation,
    shard_reports,
    run_models,
    file_feed,
    image_feed,
    weight_feed,
]

# An empty result from these jobs is a failure: there was too little data to train and test.
TRAINING_MODULES = [file_training, table_training]

Job = Callable[..., DataFrame]


def find_jobs(modules: Sequence[types.ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Find public functions in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and inspect.getmodule(function) is module
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser(
    modules: Sequence[types.ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="glyphmill", description=__doc__.replace("``", "")
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in find_jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.set_defaults(job=job)
        command.add_argument(
            "data_dir", help="folder of input tables, or a tree of IDX files"
        )
        command.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        command.add_argument(
            "--save", help="new folder to write the whole result to, as Parquet"
        )
        for parameter in list(
            inspect.signature(job, eval_str=True).parameters.values()
        )[2:]:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}", **_option(parameter)
            )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[types.ModuleType] = JOB_MODULES
) -> int:
    """Run a job, print the first result rows, and return the exit code (0 only on success)."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    n_rows = options.pop("show")
    output_path = options.pop("save")
    try:
        result = job(build_session(), **options)
        if inspect.getmodule(job) in TRAINING_MODULES and result.isEmpty():
            raise ValueError("there are too few usable records to train and test")
    except (ValueError, OSError) as error:
        print(f"{job.__name__} failed: {error}", file=sys.stderr)
        return 1
    if output_path is not None:
        result = write_table(result, output_path)
    result.show(n_rows, truncate=64)
    return 0


def _option(parameter: inspect.Parameter) -> dict:
    """Build the ``add_argument`` keyword arguments for a job parameter."""
    arg_type = parameter.annotation
    if isinstance(arg_type, types.UnionType):
        (arg_type,) = set(typing.get_args(arg_type)) - {types.NoneType}
    if parameter.default is inspect.Parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}

    if arg_type is bool:
        return kwargs | {"action": argparse.BooleanOptionalAction}
    if typing.get_origin(arg_type) is Sequence:
        return kwargs | {"nargs": "+", "type": typing.get_args(arg_type)[0]}
    return kwargs | {"type": _moment if arg_type is datetime else arg_type}


def _moment(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
