"""Command-line interface: `python -m tallyward load|run|jobs`."""

import argparse
import logging
import sys
from typing import get_args

from tallyward.catalog import discover_jobs, run_job
from tallyward.operators.checks import ExitCode
from tallyward.plans.warehouse import LoadOptions, run_warehouse
from tallyward.session import build_session
from tallyward.sources.inputs import InputForm

_CLI_FLAGS = {
    "validate_contract": "check the stored fact against its data contract and write a report",
    "strict_contract": "as --validate-contract, but fail on any violation",
    "incremental": "rewrite only the fact partitions whose rows changed; months without entries are cleared",
    "delivered_months": "the input holds only some months, each complete: replace those and keep all others",
    "anomalies": "also report three-sigma anomalies",
    "drift": "also report metadata changes since the last load with this switch",
    "dedupe": "keep only the current entry of each observation",
}


def _load(given: argparse.Namespace) -> ExitCode:
    options = LoadOptions(**{name: getattr(given, name) for name in _CLI_FLAGS})
    return run_warehouse(
        build_session(), given.input_dir, given.output_dir, options, given.form
    )


def _run_job_command(given: argparse.Namespace) -> ExitCode:
    run_job(build_session(), given.job, given.input_dir, given.output_dir)
    return ExitCode.OK


def _list_jobs(_: argparse.Namespace) -> ExitCode:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{job.__doc__.splitlines()[0]}")
    return ExitCode.OK


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input-dir", required=True, help="folder that holds the input"
    )
    io_parser.add_argument(
        "--output-dir", required=True, help="folder that receives the datasets"
    )

    parser = argparse.ArgumentParser(
        prog="tallyward", description="Warehouse and analytics for facility reports."
    )
    subparsers = parser.add_subparsers(required=True)
    load_parser = subparsers.add_parser(
        "load",
        parents=[io_parser],
        help="load JSON exports or input tables into a star schema with reports",
        epilog="Exits with 0 on success, 2 if a quality gate fails and 1 on an error.",
    )
    load_parser.add_argument(
        "--form",
        choices=get_args(InputForm),
        help="what to read; by default the first found",
    )
    for name, help_text in _CLI_FLAGS.items():
        load_parser.add_argument(
            f"--{name.replace('_', '-')}", action="store_true", help=help_text
        )
    load_parser.set_defaults(command=_load)

    run_parser = subparsers.add_parser(
        "run", parents=[io_parser], help="run one job on the input tables"
    )
    run_parser.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run_parser.set_defaults(command=_run_job_command)

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser


def main(argv: list[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    return int(args.command(args))


if __name__ == "__main__":
    sys.exit(main())
