"""CLI with one subcommand per public function in `commands`, exposing its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from changeloom import commands
from changeloom.plans.domains import DOMAINS
from changeloom.procedures.catalog import PROCEDURES
from changeloom.queries import discover_queries
from changeloom.session import build_session, scratch_scope
from changeloom.streaming.jobs import STREAM_JOBS

MAX_DISPLAY_ROWS = 100


def run_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


POSITIONALS = {
    "domain": {"choices": DOMAINS},
    "job": {"choices": STREAM_JOBS},
    "procedure": {"choices": PROCEDURES},
    "kind": {"choices": commands.EXPORT_KEYS},
    "name": {
        "choices": sorted(discover_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "statement": {"help": "the SQL to run"},
}
OPTIONS = {
    "feeds": {"help": "the folder that holds <feed>.parquet for every feed"},
    "warehouse": {"help": "the root folder of the warehouse"},
    "lake": {"help": "the root folder of the lake"},
    "source": {"help": "the folder to read or, for an extract, a JDBC URL"},
    "target": {"help": "the folder to write"},
    "state": {"help": "the folder that remembers the loaded files"},
    "connection": {"help": "a JDBC URL, or a folder for a table of files"},
    "table": {"help": "the table's name"},
    "database": {"help": "the catalog database for the registered tables"},
    "jdbc_options": {
        "help": "a JSON file with JDBC options, such as user and password"
    },
    "at": {
        "type": run_time,
        "help": "the scheduled time; give the same one to finish a run",
    },
    "domains": {
        "nargs": "+",
        "choices": DOMAINS,
        "help": "the domains to run; by default all",
    },
    "retry_wait": {
        "type": float,
        "help": "seconds to wait before a failed step is tried again",
    },
    "strict": {
        "action": "store_true",
        "help": "fail after the run if data tests have errors",
    },
    "continuous": {"action": "store_true", "help": "keep watching for files"},
    "files_per_batch": {"type": int, "help": "the most files that one batch takes"},
    "range_column": {"help": "the column whose ranges are read in parallel"},
    "range_count": {"type": int, "help": "the number of ranges, and so of connections"},
    "mark_column": {"help": "the rising column that holds the high-water mark"},
    "ids": {
        "nargs": "+",
        "type": int,
        "help": "the ids to write documents for; by default all",
    },
    "column": {"help": "the new column's name in the change files"},
    "column_type": {"help": "its Spark SQL type, such as string or decimal(18,4)"},
    "minimum": {"type": int, "help": "the fewest rows that a replica may have"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser whose namespace holds the `command` function, its arguments and `output`."""
    parser = argparse.ArgumentParser(
        "changeloom", description="Change feeds to gold marts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, command in inspect.getmembers(commands, inspect.isfunction):
        if command.__module__ != commands.__name__ or name.startswith("_"):
            continue
        summary = inspect.getdoc(command)
        signature = inspect.signature(command)
        subparser = subparsers.add_parser(
            name.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(command=command, output=None)
        for parameter in list(signature.parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        if signature.return_annotation == "DataFrame":
            subparser.add_argument(
                "--output", help="store the whole result in this new Parquet folder"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees the job fail."""
    arguments = vars(build_parser().parse_args(argv))
    command = arguments.pop("command")
    output_path = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("changeloom").setLevel(logging.INFO)

    spark = build_session()
    with scratch_scope(spark):
        result_df = command(spark, **arguments)
        if output_path:
            result_df.write.parquet(output_path)
        elif result_df is not None:
            result_df.show(MAX_DISPLAY_ROWS, truncate=False)


def _add_parameter(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name in POSITIONALS:
        parser.add_argument(parameter.name, **POSITIONALS[parameter.name])
        return
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        required=parameter.default is parameter.empty,
        default=argparse.SUPPRESS,
        **OPTIONS[parameter.name],
    )
