"""Keep long histories of repository activity, and report on them."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from repotide import datasets
from repotide.jobs import main as main_job
from repotide.jobs.ingest import ParsedFeeds
from repotide.jobs.refresh import refresh_histories
from repotide.operators.derive import PollRules
from repotide.plans import (
    estimates,
    issues,
    landing,
    polls,
    refresh,
    reports,
    storage,
    streams,
    trends,
)
from repotide.runtime import build_session
from repotide.sources.landed import read_landing_folder
from repotide.storage import files
from repotide.storage.histories import (
    CsvHistories,
    HistoryStore,
    NarrowerKey,
    ParquetHistories,
    UnreadableHistory,
)
from repotide.storage.versions import VersionedFolder, list_current_paths

_STORES = {"csv": CsvHistories, "parquet": ParquetHistories}
_QUERY_MODULES = (
    estimates,
    issues,
    landing,
    polls,
    refresh,
    reports,
    storage,
    streams,
    trends,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("repotide").setLevel(logging.INFO)
    args = _build_parser().parse_args(argv)
    try:
        args.command(args)
    except (
        UnreadableHistory,
        NarrowerKey,
        files.UnusablePath,
        AnalysisException,
    ) as error:
        sys.exit(f"repotide: error: {error}")


def _run(args: argparse.Namespace) -> None:
    """Rebuild the reports and print their paths, optionally merging new polls first."""
    store = _store(args)
    report_names = main_job.run(
        store,
        args.reports,
        _get_selected_datasets(args),
        fetch=args.fetch is not None,
        poll_folder=args.fetch,
        since=args.since,
        rules=_build_poll_rules(args),
        commit_mode=args.commit_mode,
    )
    for name in report_names:
        print(*VersionedFolder(store.spark, f"{args.reports}/{name}").current())


def _ingest(args: argparse.Namespace) -> None:
    """Parse raw JSON responses, quarantine invalid ones, and upsert the rest into the histories."""
    store = _store(args)
    parsed_feeds = ParsedFeeds(store.spark, args.parsed)
    parsed_feeds.ingest(read_landing_folder(store.spark, args.landing), args.delivery)
    refresh_histories(
        parsed_feeds.polls(args.delivery),
        store,
        _get_selected_datasets(args),
        _build_poll_rules(args),
    )
    if args.compact:
        parsed_feeds.compact()


def _query(args: argparse.Namespace) -> None:
    """Run a built-in query, and show its first rows or write the full result as Parquet."""
    result = discover_queries()[args.name](build_session(), args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _queries(args: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30} {query.__doc__}")


def _current(args: argparse.Namespace) -> None:
    """List the folders that hold the current rows of histories or reports."""
    for path in list_current_paths(build_session(), args.folder, args.name):
        print(path)


def _superseded(args: argparse.Namespace) -> None:
    """List superseded versions of histories or reports, which are safe to delete."""
    spark = build_session()
    for table in files.glob(spark, args.folder, "*"):
        for path in VersionedFolder(spark, table).superseded():
            print(path)


def _store(args: argparse.Namespace) -> HistoryStore:
    """Build the history store for the chosen format, seeded from any plain file in the other."""
    spark = build_session()
    (other_format,) = set(_STORES) - {args.format}
    seed_store = _STORES[other_format](spark, args.histories)
    return _STORES[args.format](spark, args.histories, seed_store)


def _get_selected_datasets(args: argparse.Namespace) -> list[datasets.Dataset]:
    overrides = {"referrers": datasets.REFERRERS_BY_SITE} if args.all_sites else {}
    selected = datasets.resolve_datasets(
        overrides.get(name, name) for name in args.datasets
    )
    return [dataset.stamped() for dataset in selected] if args.stamp else selected


def _build_poll_rules(args: argparse.Namespace) -> PollRules:
    return PollRules(excluded=args.exclude, whole_days=args.whole_days)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="repotide", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    run = add_command("run", _run)
    run.add_argument("--reports", required=True, help="folder for the JSON reports")
    run.add_argument(
        "--fetch", metavar="POLLS", help="first fold in this folder's poll tables"
    )
    run.add_argument(
        "--since", type=_instant, help="skip polls before this ISO time (UTC)"
    )
    run.add_argument("--commit-mode", choices=["bar", "area"], default="bar")
    _add_history_options(run)

    ingest = add_command("ingest", _ingest)
    ingest.add_argument(
        "--landing", required=True, help="folder with JSON lines per entity"
    )
    ingest.add_argument(
        "--parsed", required=True, help="folder for typed tables and quarantine"
    )
    ingest.add_argument(
        "--delivery", required=True, help="a name for these runs, parsed only once"
    )
    ingest.add_argument(
        "--compact", action="store_true", help="merge recent deliveries' files"
    )
    _add_history_options(ingest)

    query = add_command("query", _query)
    query.add_argument("name", choices=discover_queries(), metavar="name")
    query.add_argument(
        "--tables", required=True, help="folder with the poll and history tables"
    )
    query.add_argument("--output", help="a new folder for the result")

    current = add_command("current", _current)
    current.add_argument("folder")
    current.add_argument(
        "name", nargs="?", default="*", help="one report or table; default all"
    )

    add_command("queries", _queries)
    add_command("superseded", _superseded).add_argument("folder")
    return parser


def _add_history_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--histories", required=True, help="folder of the histories")
    add("--format", choices=_STORES, default="csv", help="how the histories are stored")
    add("--datasets", nargs="*", choices=datasets.NAMES, default=datasets.NAMES)
    add(
        "--exclude",
        nargs="*",
        default=(),
        metavar="REPO",
        help="ignore these repos' polls",
    )
    add(
        "--whole-days",
        action="store_true",
        help="start the commit look-back at midnight",
    )
    add(
        "--all-sites",
        action="store_true",
        help="keep every referrer of a day, not the last",
    )
    add(
        "--stamp",
        action="store_true",
        help="store poll times, so that a late poll cannot win",
    )
