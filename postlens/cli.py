"""Command-line interface for running the daily pipeline, running a single job and listing jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from postlens.plans.catalog import JOBS
from postlens.session import build_session
from postlens.sources.database import Connection

# Job parameters exposed as CLI options, mapped to (type converter, help text).
OPTIONS = {
    "tables": (str, "folder of the landed input tables"),
    "store": (str, "folder of the stored feeds, cursors and profiles"),
    "output": (str, "folder that the job writes its tables to"),
    "files": (
        str,
        "folder of landed files to read in place of the table landed_records",
    ),
    "model_folder": (str, "folder of the saved model"),
    "run_date": (
        date.fromisoformat,
        "the day of the run; public posts from this day on are left for later",
    ),
    "first_day": (
        date.fromisoformat,
        "count the posts of all earlier days towards this one",
    ),
    "days_per_step": (int, "days of a backlog that are assigned under the same topics"),
    "channel": (str, "official or public"),
    "text_col": (str, "column that holds the text"),
    "file_format": (str, "parquet or csv"),
    "limit": (int, "most posts per candidate and day"),
    "size": (int, "rows to draw from each feed"),
    "max_terms": (int, "most words in the vocabulary"),
    "seed": (int, "seed of the random choices"),
}


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and options derived from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="postlens", description="Analytics over social posts, on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        _add_options(
            subparsers.add_parser(name, help=summary, description=description), job
        )
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parameters = inspect.signature(job).parameters
    for name, parameter in parameters.items():
        if name in OPTIONS:
            arg_type, help_text = OPTIONS[name]
            flag = f"--{name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            parser.add_argument(
                flag,
                type=arg_type,
                help=help_text,
                required=required,
                default=argparse.SUPPRESS,
            )
    if "connection" in parameters:
        parser.add_argument(
            "--database-url",
            help=f"JDBC address; the password is ${Connection.password_variable}",
        )
        parser.add_argument("--database-user")
        parser.add_argument(
            "--database-writers",
            type=int,
            default=Connection.max_writers,
            help="tasks that load one table at once",
        )
    if "skip_database" in parameters:
        parser.add_argument(
            "--skip-database", action="store_true", help="publish to files only"
        )
    parser.add_argument("--master", help="Spark master, if not given to spark-submit")
    parser.add_argument(
        "--save-result",
        metavar="FOLDER",
        help="write the result to a new Parquet folder",
    )


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Run the selected job, then write its result to Parquet or show the first rows."""
    args = vars(build_parser(jobs).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postlens").setLevel(logging.INFO)

    job_kwargs = {
        name: value
        for name, value in args.items()
        if name in OPTIONS or name == "skip_database"
    }
    if args.get("database_url"):
        job_kwargs["connection"] = Connection(
            args["database_url"],
            args["database_user"],
            max_writers=args["database_writers"],
        )
    result_df = jobs[args["job"]](build_session(args["master"]), **job_kwargs)
    if args["save_result"]:
        result_df.write.parquet(args["save_result"])
    else:
        result_df.show(truncate=60)
