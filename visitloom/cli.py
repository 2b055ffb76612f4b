"""Command-line interface: ``python -m visitloom JOB DATA_DIR [options]``.

Each job's options are generated from the keyword-only parameters of its function.
"""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.sql import DataFrame

from visitloom import plans
from visitloom.periods import Period
from visitloom.runtime import build_session
from visitloom.sources.workspace import Workspace


def build_parser(jobs: ModuleType = plans) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job exported by ``jobs``."""
    parser = argparse.ArgumentParser(
        prog="visitloom", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        summary = job.__doc__.splitlines()[0]
        _add_options(
            subparsers.add_parser(name, help=summary, description=job.__doc__), job
        )
    return parser


def _add_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument(
        "--result", help="a new Parquet folder for the result; else it is shown"
    )
    for name, default in (inspect.getfullargspec(job).kwonlydefaults or {}).items():
        flag = "--" + name.replace("_", "-")
        if name == "period":
            parser.add_argument(
                "--start", default=default.start, help="default: %(default)s"
            )
            parser.add_argument(
                "--end", default=default.end, help="default: %(default)s"
            )
        elif name == "workspace":
            parser.add_argument(flag, help="the folder for the job's tables and models")
            parser.add_argument(
                "--database", help="also register the tables in this database"
            )
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif default is None:
            parser.add_argument(flag)
        else:
            arg_type = json.loads if isinstance(default, Mapping) else type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help="default: %(default)s"
            )


def main(argv: Sequence[str] | None = None, jobs: ModuleType = plans) -> None:
    """Run a job and either write its result to Parquet or show the first rows."""
    parser = build_parser(jobs)
    options = vars(parser.parse_args(argv))
    job = getattr(jobs, options.pop("job"))
    output_path = options.pop("result")
    database = options.pop("database", None)
    if database and not options["workspace"]:
        parser.error("--database needs a --workspace")
    if "start" in options:
        try:
            options["period"] = Period(options.pop("start"), options.pop("end"))
        except ValueError as exc:
            parser.error(str(exc))

    spark = build_session()
    if options.get("workspace"):
        options["workspace"] = Workspace(spark, options["workspace"], database)
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)
