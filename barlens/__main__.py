"""Run a plan from the command line: ``python -m barlens run composite_levels DATA_DIR``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from barlens.plans.catalog import PLANS
from barlens.session import build_session
from barlens.settings import TradingRules
from barlens.sources import landing


def main(argv: Sequence[str] | None = None) -> None:
    """List the plans, run one, or load raw files into an input table."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barlens").setLevel(logging.INFO)
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.command(options)
    except argparse.ArgumentError as error:
        parser.error(str(error))


def _list_plans(options: argparse.Namespace) -> None:
    for name, plan in PLANS.items():
        print(f"{name:30} {inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(options: argparse.Namespace) -> None:
    kwargs = {
        name: getattr(options, name)
        for name in ("store", "rules")
        if getattr(options, name)
    }
    if unknown := kwargs.keys() - inspect.signature(options.plan).parameters.keys():
        raise argparse.ArgumentError(
            None, f"{options.plan.__name__} takes no --{min(unknown)}"
        )
    result = options.plan(build_session(options.master), options.data_dir, **kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=False)


def _load_files(options: argparse.Namespace) -> None:
    df = landing.READERS[options.table](
        build_session(options.master), options.landing_dir
    )
    df.write.mode("append").parquet(f"{options.data_dir}/{options.table}.parquet")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlens", description="Price-bar analytics on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the plans").set_defaults(command=_list_plans)

    run = commands.add_parser("run", help="run a plan")
    run.set_defaults(command=_run_plan)
    run.add_argument("plan", type=_plan, help="a name from the list command")
    run.add_argument("data_dir", help="the folder with the input tables")
    run.add_argument(
        "--store", help="the folder for the plan's tables; reuse it to go on"
    )
    run.add_argument("--rules", type=_rules, help="a JSON file with trading rules")
    run.add_argument("--output", help="a new folder to write the result to, as Parquet")

    load = commands.add_parser(
        "load", help="append saved JSON or CSV files to an input table"
    )
    load.set_defaults(command=_load_files)
    load.add_argument("table", choices=landing.READERS)
    load.add_argument("landing_dir", help="the folder with the saved files")
    load.add_argument("data_dir", help="the folder with the input tables")
    return parser


def _plan(name: str) -> Callable[..., DataFrame]:
    if name not in PLANS:
        raise argparse.ArgumentTypeError(
            f"there is no plan called {name}; see the list command"
        )
    return PLANS[name]


def _rules(path: str) -> TradingRules:
    try:
        return TradingRules.from_json(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


if __name__ == "__main__":
    main()
