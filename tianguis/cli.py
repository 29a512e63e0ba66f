"""Run a job on a directory of input tables, or query a published release with SQL."""

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tianguis.jobs import JOBS
from tianguis.session import build_session
from tianguis.sources.releases import get_latest_release

# The Python defaults for these parameters are only examples, so the CLI requires explicit values.
REQUIRED_OPTIONS = {"out_dir", "year", "month", "name", "names", "moment"}

_PARSING = {
    int: {"type": int},
    float: {"type": float},
    bool: {"action": "store_true"},
    date: {"type": date.fromisoformat},
    datetime: {"type": datetime.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def sql(spark: SparkSession, data_dir: str, *, query: str) -> DataFrame:
    """Run a Spark SQL query against the latest release in the data directory."""
    get_latest_release(spark, data_dir).create_views()
    return spark.sql(query)


COMMANDS = JOBS | {"sql": sql}


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = COMMANDS
) -> int:
    """Run a command and return its exit code: 1 if ``quality_gate`` did not pass, otherwise 0."""
    options = vars(_build_parser(jobs).parse_args(argv))
    command, data_dir, master, save_path, show_rows = (
        options.pop(name) for name in ("command", "data_dir", "master", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tianguis").setLevel(logging.INFO)

    result_df = jobs[command](build_session(master), data_dir, **options)
    if save_path:
        result_df.write.parquet(save_path)
    elif show_rows:
        result_df.show(show_rows, truncate=False)
    return int(
        command == "quality_gate"
        and not result_df.filter("status != 'passed'").isEmpty()
    )


def _build_parser(jobs: Mapping[str, Callable]) -> ArgumentParser:
    common = ArgumentParser(add_help=False)
    common.add_argument(
        "--data-dir", required=True, help="folder of input tables or of releases"
    )
    common.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    common.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--show", metavar="N", type=int, default=20, help="else print N rows"
    )

    parser = ArgumentParser(prog="tianguis", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name, parents=[common], help=summary, description=docstring
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(parser: ArgumentParser, job: Callable[..., DataFrame]) -> None:
    """Add a CLI option for each keyword-only parameter of the job."""
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        required = name in REQUIRED_OPTIONS or parameter.default is parameter.empty
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            required=required,
            default=date.today() if name == "today" else parameter.default,
            help=None if required else "default: %(default)s",
            **_PARSING.get(parameter.annotation, {}),
        )
