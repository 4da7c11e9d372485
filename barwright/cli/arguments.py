"""Argument parser for the CLI subcommands and their options."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime

from barwright.cli import commands
from barwright.defaults import FILES_PER_BATCH, INDEX_SYMBOL, KEY_PREFIX
from barwright.registry import Query, discover_queries, get_optional_parameters
from barwright.sources.folder_table import MAX_ROWS_PER_FILE
from barwright.sources.layouts import Layout
from barwright.sources.vendor_files import FILE_FORMATS

# String parser for each optional parameter of a named query.
_PARAMETER_PARSERS = {
    "layout": Layout,
    "job_name": str,
    "index": str,
    "published_at": datetime.fromisoformat,
    **dict.fromkeys(("today", "start", "end", "cutoff"), date.fromisoformat),
}


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The parsed namespace exposes the subcommand's handler as ``run``."""
    option_groups_by_handler = {
        commands.ingest: (_vendor_input, _delivery, _ingest_options),
        commands.scheduled: (_vendor_input, _delivery, _watchlist),
        commands.nightly: (_vendor_input, _delivery, _watchlist, _published_table),
        commands.dispatch: (_messages, _requests, _dispatch_options),
        commands.refine: (_raw_lake, _refined_table),
        commands.refresh: (_requests, _raw_lake, _refined_table),
        commands.drift: (_raw_lake, _refined_table, _result),
        commands.follow_uploads: (_messages, _raw_lake, _refined_table, _pace),
        commands.follow_quotes: (
            _quote_folder,
            _raw_lake,
            _announcements,
            _layout,
            _pace,
        ),
        commands.migrate: (_legacy_lake, _raw_lake, _layout),
        commands.compact: (_raw_lake, _compact_options),
        commands.purge: (_raw_lake, _refined_table, _retention),
        commands.query: (_query_options, _result),
    }
    parser = ArgumentParser(
        prog="barwright", description="Daily market quotes on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for handler, option_groups in option_groups_by_handler.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(handler), description=_get_doc_summary(handler)
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def _vendor_input(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="file or folder of vendor downloads"
    )
    parser.add_argument(
        "--format",
        choices=("quotes", "frames", "csv-per-symbol", *FILE_FORMATS),
        default="quotes",
        help="a vendor_quotes or vendor_frames table; files <symbol>.csv that each have their own "
        "headings; or files that all have the same",
    )
    parser.add_argument(
        "--symbol", help="the symbol of files that have no Symbol column"
    )
    parser.add_argument(
        "--date-format", help="Spark pattern of dates that are not yyyy-MM-dd"
    )


def _delivery(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--start", type=date.fromisoformat, help="default: a week before today"
    )
    parser.add_argument(
        "--end", type=date.fromisoformat, help="included; default: today"
    )
    parser.add_argument(
        "--today", type=date.fromisoformat, help="default: the date in UTC"
    )
    parser.add_argument("--destination", help="bucket or folder, as any Hadoop URI")
    parser.add_argument(
        "--prefix", default=KEY_PREFIX, help="the lake's folder in the destination"
    )
    parser.add_argument(
        "--report", help="folder for the symbols and frames that gave no bars"
    )
    parser.add_argument(
        "--log", help="folder for the write log; default: <destination>/loads"
    )
    parser.add_argument(
        "--messages",
        help="folder in which writes are announced; default: <destination>/messages",
    )
    _layout(parser)


def _announcements(parser: ArgumentParser) -> None:
    parser.add_argument("--messages", help="folder in which writes are announced")


def _ingest_options(parser: ArgumentParser) -> None:
    ticker_group = parser.add_mutually_exclusive_group()
    ticker_group.add_argument(
        "--tickers", nargs="*", default=[INDEX_SYMBOL], help="default: the index"
    )
    ticker_group.add_argument(
        "--all-tickers", action="store_true", help="every symbol delivered"
    )
    parser.add_argument(
        "--all-days", action="store_true", help="no default for --start and --end"
    )
    parser.add_argument(
        "--local-output", help="trial lake, used instead of the destination"
    )
    parser.add_argument(
        "--overwrite", action="store_true", help="replace existing partitions"
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="list objects instead of writing"
    )
    parser.add_argument(
        "--output", help="new folder for that list; default: print all of it"
    )


def _watchlist(parser: ArgumentParser) -> None:
    ticker_group = parser.add_mutually_exclusive_group(required=True)
    ticker_group.add_argument("--tickers", nargs="+", help="the symbols to land")
    ticker_group.add_argument(
        "--watchlist", help="a watchlist table of the symbols to land"
    )


def _messages(parser: ArgumentParser) -> None:
    parser.add_argument("--messages", required=True, help="folder of upload messages")
    parser.add_argument(
        "--format",
        choices=("table", "documents"),
        default="table",
        help="an upload_notifications table, or one JSON document per file",
    )


def _requests(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="folder of the refine requests"
    )


def _dispatch_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--job-name", required=True, help="the refine job that requests name"
    )
    parser.add_argument(
        "--dead-letters", help="folder for messages that lead to no refresh"
    )


def _raw_lake(parser: ArgumentParser) -> None:
    parser.add_argument("--raw-path", required=True, help="the raw lake")


def _legacy_lake(parser: ArgumentParser) -> None:
    parser.add_argument("--legacy-path", required=True, help="the older lake")


def _quote_folder(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="folder in which vendor_quotes files appear"
    )


def _refined_table(parser: ArgumentParser) -> None:
    _published_table(parser)
    _layout(parser)


def _published_table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output-path", required=True, help="folder of the refined table"
    )
    parser.add_argument("--database", required=True, help="its database in the catalog")
    parser.add_argument("--table", required=True, help="its name in the catalog")


def _layout(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--layout", type=Layout, choices=list(Layout), help="folders to write"
    )


def _pace(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--every", help="such as '1 minute'; default: stop once caught up"
    )
    parser.add_argument(
        "--files-per-batch", type=int, default=FILES_PER_BATCH, help="at most"
    )


def _compact_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output-path", required=True, help="folder of the compacted copy"
    )
    parser.add_argument(
        "--rows-per-file", type=int, default=MAX_ROWS_PER_FILE, help="at most"
    )


def _retention(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--keep-from", type=date.fromisoformat, required=True, help="first day"
    )


def _query_options(parser: ArgumentParser) -> None:
    queries = discover_queries()
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(map(_describe, queries.values()))
    parser.add_argument(
        "name", choices=queries, metavar="name", help="one of the queries below"
    )
    parser.add_argument(
        "--tables", required=True, help="folder that holds <table>.parquet"
    )
    parser.add_argument(
        "--set",
        dest="parameters",
        action="append",
        default=[],
        type=_parameter,
        metavar="NAME=VALUE",
        help="one of the parameters listed with the query",
    )


def _result(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )


def _parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    if name not in _PARAMETER_PARSERS:
        raise ArgumentTypeError(f"no query has a parameter '{name}'")
    return name, _PARAMETER_PARSERS[name](value)


def _describe(query: Query) -> str:
    usage_parts = [
        query.__name__,
        *(f"[{name}]" for name in get_optional_parameters(query)),
    ]
    return f"{' '.join(usage_parts)}\n    {_get_doc_summary(query)}"


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
