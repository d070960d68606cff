"""Command-line interface. Each job is a subcommand with arguments generated from its signature."""

import argparse
import inspect
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import DataFrame

from tallyard import streaming
from tallyard.operators.encryption import Key
from tallyard.plans import custom, deploy, environments, logs, orders, runs
from tallyard.session import build_session
from tallyard.sources.files import copy_dataset

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in (orders, deploy, environments, runs, logs, custom, streaming)
    for name in module.__all__
} | {"copy_dataset": copy_dataset}
TABLE_JOBS = {
    name: job
    for name, job in JOBS.items()
    if "tables_dir" in inspect.signature(job).parameters
}


def _file_argument_options(
    parse: Callable[[str], Any], description: str
) -> dict[str, Any]:
    """Return argparse options that read a value from a file, keeping secrets out of process lists and shell history."""

    def parse_file(path: str) -> Any:
        try:
            return parse(Path(path).read_text())
        except (OSError, ValueError):
            raise argparse.ArgumentTypeError(
                f"expected a readable file with {description}"
            ) from None

    return {"type": parse_file, "metavar": "FILE", "help": f"file with {description}"}


def _argument_options(annotation: Any) -> dict[str, Any]:
    """Return the argparse options for a parameter's type annotation."""
    if isinstance(annotation, UnionType):
        return _argument_options(get_args(annotation)[0])
    if get_origin(annotation) in (Sequence, Iterable):
        return {**_argument_options(get_args(annotation)[0]), "nargs": "+"}
    if get_origin(annotation) is Mapping:
        return _file_argument_options(json.loads, "a JSON object")
    if annotation is Key:
        return _file_argument_options(
            lambda text: Key(bytes.fromhex(text)), "a key of 16, 24 or 32 bytes in hex"
        )
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation in (date, datetime):
        return {
            "type": annotation.fromisoformat,
            "metavar": "YYYY-MM-DD" if annotation is date else "YYYY-MM-DDTHH:MM",
        }
    return {"type": annotation}


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    options = _argument_options(parameter.annotation)
    has_default = parameter.default is not parameter.empty
    if parameter.name == "output_dir" or not (
        has_default or parameter.kind is parameter.KEYWORD_ONLY
    ):
        subparser.add_argument(parameter.name, **options)
        return
    # A scheduled run must never fall back on the library's default reporting period.
    if has_default and not isinstance(parameter.default, date):
        options = {
            "help": "default: %(default)s",
            **options,
            "default": parameter.default,
        }
    else:
        options["required"] = not isinstance(parameter.annotation, UnionType)
    subparser.add_argument(f"--{parameter.name.replace('_', '-')}", **options)


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tallyard", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            if Callable not in map(get_origin, get_args(parameter.annotation)):
                _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the whole result to this new Parquet folder",
        )
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
) -> None:
    """Run the job named in `argv`, then save its result or show the first rows."""
    arguments = vars(build_parser(jobs).parse_args(argv))
    name = arguments.pop("job")
    output_path = arguments.pop("save")
    try:
        result_df = jobs[name](build_session(f"tallyard {name}"), **arguments)
    except (FileNotFoundError, ValueError) as error:
        raise SystemExit(f"tallyard {name}: {error}") from error
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
