"""Run any job from the command line: ``python -m spinrank JOB DATA_DIR [OPTION=VALUE ...]``."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from spinrank.plans import (
    als,
    backtest,
    baselines,
    cold_start,
    comparison,
    evaluation,
    exploration,
    indexing,
    logistic,
    preparation,
    profiling,
    runs,
    sampling,
    stored_models,
    updates,
)
from spinrank.runtime import build_session
from spinrank.sources import snapshots
from spinrank.streaming import jobs as streams

JOB_MODULES = (
    preparation,
    updates,
    profiling,
    sampling,
    indexing,
    baselines,
    als,
    logistic,
    comparison,
    backtest,
    stored_models,
    exploration,
    evaluation,
    cold_start,
    runs,
    streams,
)


def find_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Callable]:
    """Return the public functions in ``modules`` whose first parameters are (spark, data_dir)."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def _option(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, reading VALUE as a Python literal and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected OPTION=VALUE, not {text!r}")
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser(jobs: dict[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="spinrank", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters.values()
        defaults = " ".join(
            f"{p.name}={p.default!r}" for p in parameters if p.default is not p.empty
        )
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "options", nargs="*", type=_option, metavar="OPTION=VALUE", help=defaults
        )
        command.add_argument(
            "--save", metavar="FOLDER", help="also store the returned rows there"
        )
        command.add_argument(
            "--show", type=int, default=30, metavar="N", help="rows to print"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    jobs = find_jobs(modules)
    args = _build_parser(jobs).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spinrank").setLevel(logging.INFO)
    result_df = jobs[args.job](build_session(), args.data_dir, **dict(args.options))
    if args.save:
        result_df = snapshots.publish_table(args.save, args.job, result_df)
    result_df.show(args.show, truncate=60)
