"""Command-line interface: `hourbook <job> <folder> [options]`, with one option per job parameter."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date

from hourbook.billing.tasks import Scope
from hourbook.jobs import BILLING_PACKAGES, Job, all_jobs
from hourbook.session import build_session

# argparse settings for each supported parameter type. Parameters of other types can be set only from Python.
_ARGPARSE_KWARGS_BY_TYPE = {
    str: {"type": str},
    str | None: {"type": str},
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat},
    tuple[date, date]: {
        "type": date.fromisoformat,
        "nargs": 2,
        "metavar": ("FIRST_DAY", "LAST_DAY"),
    },
    tuple[int, ...]: {"type": int, "nargs": "*", "metavar": "ID"},
}


def _add_parameters(parser: argparse.ArgumentParser, job_fn: Job) -> None:
    """Add required job parameters as positional arguments and the rest as options, expanding `scope` by field."""
    parameters = dict(inspect.signature(job_fn).parameters)
    if "scope" in parameters:
        parameters = dict(inspect.signature(Scope).parameters) | parameters
    for name, parameter in parameters.items():
        argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation)
        if argparse_kwargs and parameter.default is parameter.empty:
            parser.add_argument(name, **argparse_kwargs)
        elif argparse_kwargs:
            help_text = (
                None
                if parameter.default is None
                else f"default: {_format_cli_value(parameter.default)}"
            )
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                help=help_text,
                **argparse_kwargs,
            )


def _format_cli_value(value: object) -> str:
    return " ".join(map(str, value)) if isinstance(value, tuple) else str(value)


def build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = argparse.ArgumentParser(
        prog="hourbook", description="Reconcile ordered hours with delivered work."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job_fn in jobs.items():
        description = inspect.getdoc(job_fn)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        _add_parameters(subparser, job_fn)
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet; else some rows are shown",
        )
    return parser


def build_job_kwargs(job_fn: Job, cli_args: Mapping[str, object]) -> dict[str, object]:
    """Build a job's keyword arguments, combining the scope options into a single `Scope`."""
    kwargs = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in cli_args.items()
    }
    job_params = inspect.signature(job_fn).parameters
    scope_fields = [
        field.name
        for field in dataclasses.fields(Scope)
        if field.name in kwargs and field.name not in job_params
    ]
    if scope_fields:
        kwargs["scope"] = Scope(**{name: kwargs.pop(name) for name in scope_fields})
    return kwargs


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = BILLING_PACKAGES
) -> None:
    """Parse the command-line arguments and run the selected job from `packages`."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hourbook").setLevel(logging.INFO)
    jobs = all_jobs(packages)
    cli_args = vars(build_parser(jobs).parse_args(argv))
    job_fn = jobs[cli_args.pop("job")]
    master = cli_args.pop("master")
    output_path = cli_args.pop("output")
    result = job_fn(build_session(master), **build_job_kwargs(job_fn, cli_args))
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show()
