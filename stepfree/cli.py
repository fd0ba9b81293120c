"""Run any job from the command line. Each job's keyword options are exposed as flags."""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Sequence

from stepfree.catalog import JOBS, get_job_options
from stepfree.errors import BadInputError
from stepfree.session import build_session

# Help text for options shared across jobs. Job-specific options are documented in the job's docstring.
OPTION_HELP = {
    "lake_dir": "root of the lake; without it, a new one is made in the checkpoint folder",
    "year": "year to work on",
    "first_year": "first year of the history",
    "last_year": "last year of the history",
    "kept_types": "types of stop area that belong to the rail network",
    "files_per_batch": "most input files in one batch",
    "schemes": "kinds of address that may be fetched",
    "reach_m": "metres that a traveller can be expected to go to another station",
}


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="stepfree", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.formatter_class = argparse.RawDescriptionHelpFormatter
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print (default: 20)",
        )
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
        for option in get_job_options(job):
            _add_option(subparser, option)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the selected job and return the exit code."""
    options = vars(build_parser().parse_args(argv))
    name, data_dir, output, show_rows, master = map(
        options.pop, ("job", "data_dir", "output", "show", "master")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stepfree").setLevel(logging.INFO)

    spark = build_session(f"stepfree {name}", master)
    try:
        result_df = JOBS[name](spark, data_dir, **options)
    except (BadInputError, FileNotFoundError) as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    if output:
        result_df.write.parquet(output)
        result_df = spark.read.parquet(output)
    if show_rows:
        result_df.show(show_rows, truncate=40)
    return 0


def _add_option(subparser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = f"--{option.name.replace('_', '-')}"
    value_type = next(iter(typing.get_args(option.annotation)), option.annotation)
    kwargs = {"help": OPTION_HELP.get(option.name, "")}
    if option.default is option.empty:
        kwargs["required"] = True
    elif option.default is not None:
        kwargs = {
            "help": f"{kwargs['help']} (default: %(default)s)".strip(),
            "default": option.default,
        }
    if value_type is bool:
        subparser.add_argument(flag, action=argparse.BooleanOptionalAction, **kwargs)
    else:
        is_list = typing.get_origin(option.annotation) is Sequence
        subparser.add_argument(
            flag, type=value_type, nargs="+" if is_list else None, **kwargs
        )
