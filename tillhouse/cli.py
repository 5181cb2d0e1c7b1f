"""The command line: ``python -m tillhouse <command>``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillhouse import commands
from tillhouse.plans.reports import REPORT_YEAR
from tillhouse.queries import catalogue
from tillhouse.session import build_session
from tillhouse.sources.arrivals import DELIVERIES_PER_BATCH
from tillhouse.sources.jdbc import Database
from tillhouse.streaming.micro_batches import Schedule
from tillhouse.warehouse.star import STAR_TABLES
from tillhouse.warehouse.validation import RETRYABLE_REASONS

Command = Callable[[SparkSession, Namespace], int | None]

_PATH_ARG_HELP = {
    "warehouse": "root folder of the warehouse",
    "transactions": "transaction CSV file or folder, which may have subfolders batch_no=N",
    "products": "product master CSV file or folder",
    "customers": "customer master CSV file or folder",
    "data": "folder of Parquet tables, or a warehouse if the query only reads the star schema",
    "output": "folder for the results",
    "progress": "folder in which the stream keeps its progress",
    "announcements": "folder in which complete deliveries are announced",
    "new-facts": "plain Parquet folder that receives every loaded fact once",
    "settings": "INI file with a database's url, user etc. in the section [jdbc]",
}
_CSV_INPUTS = ("transactions", "products", "customers")


def _format_query_list() -> str:
    lines = []
    for module in catalogue.MODULES:
        lines += ["", module.__doc__]
        for name, query in catalogue.discover_queries(module).items():
            lines.append(f"  {name}: {query.__doc__.splitlines()[0]}")
    return "\n".join(lines)


def _add_schedule_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--drain", action="store_true", help="stop when the input is used up"
    )
    options.add_argument(
        "--interval", default=Schedule.interval, help="time between micro-batches"
    )


def build_parser() -> ArgumentParser:
    """The parser for all commands. It leaves the chosen one in ``command``."""
    parser = ArgumentParser(prog="tillhouse", description="A retail sales warehouse.")
    choices = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *paths: str, optional: Sequence[str] = ()
    ) -> ArgumentParser:
        purpose = command.__doc__
        options = choices.add_parser(
            command.__name__, help=purpose, description=purpose
        )
        options.set_defaults(command=command)
        for path in (*paths, *optional):
            options.add_argument(
                f"--{path}", required=path in paths, help=_PATH_ARG_HELP[path]
            )
        return options

    options = add(commands.create, "warehouse")
    options.add_argument("--replace", action="store_true", help="empty it first")
    add(commands.load, *_CSV_INPUTS, "warehouse")

    extras = ("announcements", "new-facts", "settings")
    options = add(
        commands.stream, *_CSV_INPUTS, "warehouse", "progress", optional=extras
    )
    _add_schedule_options(options)
    options.add_argument(
        "--follow-masters", action="store_true", help="reread changed masters"
    )
    options.add_argument(
        "--files-per-load", type=int, help="instead of a bound in bytes"
    )
    options.add_argument(
        "--deliveries-per-load", type=int, default=DELIVERIES_PER_BATCH
    )
    options.add_argument("--connections", type=int, default=Database.connections)
    options = add(commands.announce, "announcements")
    options.add_argument("batch_no", type=int, nargs="+")
    options.add_argument(
        "--empty", action="store_true", help="the deliveries have no folder"
    )
    options = add(commands.live, "new-facts", "warehouse", "output", "progress")
    options.add_argument("name", choices=commands.LIVE_TOTALS)
    _add_schedule_options(options)

    for command, paths in ((commands.report, ()), (commands.run, _CSV_INPUTS)):
        options = add(command, *paths, "warehouse", "output")
        options.add_argument("--year", type=int, default=REPORT_YEAR)
    options = add(commands.query, "data", "output")
    options.add_argument(
        "name", choices=catalogue.QUERIES, metavar="NAME", help="see below"
    )
    options.epilog, options.formatter_class = (
        _format_query_list(),
        RawDescriptionHelpFormatter,
    )
    options = add(commands.sql, "warehouse")
    options.add_argument("statement")
    for listing in (
        options,
        add(commands.log, "warehouse"),
        add(commands.rejects, "warehouse"),
    ):
        listing.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
        listing.add_argument(
            "--output", help="folder that receives all rows as Parquet"
        )

    options = add(commands.retry, "products", "customers", "warehouse")
    options.add_argument(
        "--reason", choices=RETRYABLE_REASONS, default="unknown_product"
    )
    add(commands.check, "warehouse")
    add(commands.repair, "products", "customers", "warehouse")
    for command in (commands.refresh, commands.compact):
        add(command, "warehouse")

    add(commands.dump, "warehouse", "output")
    options = add(commands.jdbc, "warehouse", "settings")
    options.add_argument(
        "--afresh", action="store_true", help="export everything again"
    )
    options.add_argument("--connections", type=int, default=Database.connections)
    options = add(commands.takeover, "settings", "warehouse")
    for table in STAR_TABLES:
        options.add_argument(
            f"--{table.replace('_', '-')}", default=table, help="its name there"
        )
    options.add_argument("--connections", type=int, default=Database.connections)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    return args.command(build_session(), args) or 0
