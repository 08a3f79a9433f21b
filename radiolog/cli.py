"""Command-line interface. Run `python -m radiolog --help` to list the commands."""

import inspect
import json
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from radiolog import catalog
from radiolog.functions.times import NETWORK_ZONE
from radiolog.jobs import exports, maintenance
from radiolog.jobs.dump_import import import_dump
from radiolog.jobs.feed_ingest import ingest_feed, resume_feed
from radiolog.jobs.refresh import preview_contact_changes, refresh
from radiolog.jobs.registry_load import load_registry
from radiolog.operators.feed.cursors import get_latest_cursors
from radiolog.operators.lookups import call_log, users
from radiolog.operators.registry.history import get_changed_id_history
from radiolog.operators.roster.heard import sort_by_recency
from radiolog.session import build_session
from radiolog.sources import landed
from radiolog.sources.contact_files import JSON_OPTIONS
from radiolog.sources.store import Store
from radiolog.sources.tables import read_table
from radiolog.streaming import ingest, reports
from radiolog.streaming.live_table import LiveTable

Command = Callable[[SparkSession, Namespace], DataFrame | None]

FEED_REPORTS = {
    "active-calls": reports.ActiveCalls,
    "call-completion": reports.CallCompletion,
}
CALL_REPORTS = {
    "heard-roster": reports.HeardRoster,
    "talkgroup-activity": reports.TalkgroupActivity,
    "radio-sessions": reports.RadioSessions,
}
QUERY_PARAMETERS = ("since", "retention", "as_of", "cutoff", "talkgroup", "limit")

OPTIONS = {
    "store": {"help": "folder of the store"},
    "data_dir": {"help": "folder of <table>.parquet tables, or a store"},
    "feed": {"help": "folder of landed responses, or a .parquet table of them"},
    "registry": {
        "help": "folder of landed snapshots, a .parquet table, or a .json or .jsonl file"
    },
    "zone": {
        "default": NETWORK_ZONE,
        "help": "zone of the bridges' clocks (default: %(default)s)",
    },
    "resume": {
        "action": "store_true",
        "help": "take only polls after each bridge's last logged one",
    },
    "aliases": {
        "type": Path,
        "help": "JSON file with an ordered list of [text, replacement]",
    },
    "format": {"choices": list(exports.FILE_NAMES), "help": "write only this file"},
    "to": {"help": "file or folder to write (default: a folder of the store)"},
    "stream": {
        "choices": ["feed", "registry", "new-calls", *FEED_REPORTS, *CALL_REPORTS]
    },
    "every": {
        "help": "keep running, with a batch every so often, such as '30 seconds'"
    },
    "files_per_batch": {"type": int, "help": "the most input files in one batch"},
    "query": {"help": "name of a query; see the command 'queries'"},
    "since": {"help": "look-back, such as '2 days' or '90 min'"},
    "retention": {"help": "how long calls stay in the live table, such as '28 days'"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "time to look back from, UTC unless stated",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "help": "time up to which a model learns",
    },
    "talkgroup": {"help": "name of a talkgroup, in any case"},
    "radio_id": {"type": int},
    "callsign": {},
    "limit": {
        "type": int,
        "help": f"most calls to show (default: {call_log.DEFAULT_LIMIT})",
    },
    "output": {
        "help": "new folder for the result as Parquet (default: JSON lines on stdout)"
    },
}


def run_import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Initialize a store from a dump of calls, ingest log and registry history, quarantining bad rows."""
    dump = {
        name: read_table(spark, args.data_dir, name) for name in maintenance.IMPORTERS
    }
    outcomes = import_dump(dump, Store(spark, args.store)).groupBy(
        "table_name", "outcome"
    )
    return outcomes.agg(F.sum("n_rows").alias("n_rows")).orderBy(
        "table_name", "outcome"
    )


def run_ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed feed responses into the store."""
    payloads = landed.read_feed(spark, args.feed)
    store = Store(spark, args.store)
    if args.resume:
        return resume_feed(payloads, store, args.zone)
    new_calls = ingest_feed(payloads, store, args.zone)
    return new_calls.groupBy("cbridge").agg(F.count("*").alias("n_added"))


def run_load_registry(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load each registry snapshot into the store atomically."""
    return load_registry(
        landed.read_registry(spark, args.registry), Store(spark, args.store)
    )


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Publish the contact lists and the JSON roster."""
    store = Store.existing(spark, args.store)
    if not args.format:
        print(exports.export_bundle(store, args.to))
    else:
        exports.export_file(store, args.format, _get_required_arg(args, "to"))


def run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Ingest the feed, load the registry and publish the exports."""
    payloads = landed.read_feed(spark, args.feed)
    pages = landed.read_registry(spark, args.registry)
    print(refresh(payloads, pages, Store(spark, args.store), args.zone, args.to))


def run_realias(spark: SparkSession, args: Namespace) -> DataFrame:
    """Recompute the stored talkgroups from a new list of aliases."""
    aliases = json.loads(args.aliases.read_text(encoding="utf-8"))
    if not isinstance(aliases, list) or not all(map(_is_alias, aliases)):
        raise ValueError(f"{args.aliases} must hold a list of [text, replacement]")
    changed_calls = maintenance.realias(Store.existing(spark, args.store), aliases)
    return changed_calls.groupBy("old_talkgroup", "new_talkgroup").agg(
        F.count("*").alias("n_calls")
    )


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the store's tables into larger files."""
    maintenance.compact(Store.existing(spark, args.store))


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Move old calls from the live table to the archive."""
    n_archived = maintenance.archive_calls(
        Store.existing(spark, args.store), args.retention, args.as_of
    )
    print(json.dumps({"n_archived": n_archived}))


def run_follow(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query continuously or until all available input is processed."""
    _start_stream(Store(spark, args.store), args).awaitTermination()


def show_live(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current state of a report maintained by 'follow'."""
    store = Store.existing(spark, args.store)
    report = _build_live_report(store, args)
    if isinstance(report, reports.HeardRoster):
        return report.read_with_users(store.registry.history(), store.archived_calls())
    return report.read()


def show_talkgroups(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show recently active talkgroups."""
    calls = Store.existing(spark, args.store).all_calls()
    return call_log.talkgroup_activity(
        calls, **_get_provided_args(args, "since", "as_of")
    )


def show_calls(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show recent calls, optionally filtered by talkgroup."""
    calls = Store.existing(spark, args.store).all_calls()
    window = _get_provided_args(args, "since", "as_of")
    if args.talkgroup is None:
        return call_log.calls_since(calls, **window)
    return call_log.calls_by_talkgroup(calls, args.talkgroup, **window)


def show_calls_by_id(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the latest calls from a registered radio."""
    store = Store.existing(spark, args.store)
    return call_log.calls_by_id(
        store.all_calls(),
        store.registry.history(),
        args.radio_id,
        **_get_provided_args(args, "limit"),
    )


def show_user(spark: SparkSession, args: Namespace) -> DataFrame:
    """Look up users by radio id or by callsign."""
    history = Store.existing(spark, args.store).registry.history()
    if len(_get_provided_args(args, "radio_id", "callsign")) != 1:
        raise ValueError("give either --radio-id or --callsign")
    if args.callsign is None:
        return users.user_by_id(history, args.radio_id)
    return users.user_by_callsign(history, args.callsign)


def show_roster(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show every radio ever heard, most recent first."""
    return sort_by_recency(exports.read_roster(Store.existing(spark, args.store)))


def show_contact_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show which contacts a refresh would add, remove or update."""
    store = Store.existing(spark, args.store)
    payloads = landed.read_feed(spark, args.feed)
    pages = landed.read_registry(spark, args.registry)
    return preview_contact_changes(
        store.all_calls(), store.registry.history(), payloads, pages, zone=args.zone
    )


def show_changes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the full history of recently changed radio ids."""
    history = Store.existing(spark, args.store).registry.history()
    return get_changed_id_history(history, **_get_provided_args(args, "since", "as_of"))


def show_cursors(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the cursor for each bridge's next poll."""
    return get_latest_cursors(Store.existing(spark, args.store).ingest_log.read())


def list_queries(_spark: SparkSession, _args: Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(catalog.discover_queries().items()):
        print(f"{name:30}{inspect.getdoc(query)}")


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query."""
    query = catalog.discover_queries().get(args.query)
    if query is None:
        raise ValueError(f"there is no query named {args.query!r}")
    parameters = _get_provided_args(args, *QUERY_PARAMETERS)
    if unknown := parameters.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(
            f"{args.query} does not take {', '.join(map(_to_cli_flag, sorted(unknown)))}"
        )
    return query(spark, args.data_dir, **parameters)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="radiolog", description="Call logs of a digital radio network."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Command,
        required: Sequence[str],
        optional: Sequence[str] = (),
    ) -> None:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, output=None)
        for option in (*required, *optional):
            subparser.add_argument(
                _to_cli_flag(option), required=option in required, **OPTIONS[option]
            )

    add_command("import", run_import, ["store", "data_dir"])
    add_command("ingest", run_ingest, ["store", "feed"], ["zone", "resume"])
    add_command("load-registry", run_load_registry, ["store", "registry"])
    add_command("export", run_export, ["store"], ["format", "to"])
    add_command("refresh", run_refresh, ["store", "feed", "registry"], ["zone", "to"])
    add_command("realias", run_realias, ["store", "aliases"])
    add_command("compact", run_compact, ["store"])
    add_command("archive", run_archive, ["store", "retention"], ["as_of"])
    stream_options = ["feed", "registry", "zone", "every", "files_per_batch"]
    add_command("follow", run_follow, ["store", "stream"], stream_options)
    add_command("live", show_live, ["store", "stream"], ["zone", "output"])
    add_command("talkgroups", show_talkgroups, ["store"], ["since", "as_of", "output"])
    add_command(
        "calls", show_calls, ["store"], ["talkgroup", "since", "as_of", "output"]
    )
    add_command(
        "calls-by-id", show_calls_by_id, ["store", "radio_id"], ["limit", "output"]
    )
    add_command("user", show_user, ["store"], ["radio_id", "callsign", "output"])
    add_command("roster", show_roster, ["store"], ["output"])
    add_command(
        "contact-changes",
        show_contact_changes,
        ["store", "feed", "registry"],
        ["zone", "output"],
    )
    add_command("changes", show_changes, ["store"], ["since", "as_of", "output"])
    add_command("cursors", show_cursors, ["store"], ["output"])
    add_command("queries", list_queries, [])
    add_command("run", run_query, ["query", "data_dir"], [*QUERY_PARAMETERS, "output"])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        result = args.run(SparkSession.getActiveSession() or build_session(), args)
        if result is not None:
            _write_result(result, args.output)
    except BrokenPipeError:
        # The reader closed the pipe. Redirect stdout so Python's flush on exit does not fail again.
        os.dup2(os.open(os.devnull, os.O_WRONLY), sys.stdout.fileno())
    except (ValueError, OSError, AnalysisException) as error:
        print(f"radiolog: {error}", file=sys.stderr)
        return 2
    return 0


def _write_result(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
        return
    for (line,) in df.select(F.to_json(F.struct("*"), JSON_OPTIONS)).toLocalIterator():
        print(line)


def _start_stream(store: Store, args: Namespace) -> StreamingQuery:
    if args.stream == "registry":
        return ingest.start_registry_load(
            _get_required_arg(args, "registry"), store, args.every
        )
    if args.stream in CALL_REPORTS:
        return _build_live_report(store, args).start(
            store.calls.stream(args.files_per_batch), args.every
        )
    if args.stream == "feed":
        feed_path = _get_required_arg(args, "feed")
        return ingest.start_feed_ingest(
            feed_path, store, args.zone, args.every, args.files_per_batch
        )

    payloads = landed.stream_feed(
        store.spark, _get_required_arg(args, "feed"), args.files_per_batch
    )
    if args.stream == "new-calls":
        output_table = ingest.new_calls_table(store.spark, store.live / args.stream)
        return ingest.start_call_dedup(
            payloads,
            store.calls.keys_on,
            output_table,
            args.zone,
            store.aliases(),
            args.every,
        )
    return _build_live_report(store, args).start(payloads, args.every)


def _build_live_report(store: Store, args: Namespace) -> LiveTable:
    report_dir = store.live / args.stream
    if args.stream in FEED_REPORTS:
        return FEED_REPORTS[args.stream](store.spark, report_dir, args.zone)
    if args.stream in CALL_REPORTS:
        # Rewriting the calls table moves every row to a new file, so its reports restart from scratch.
        return CALL_REPORTS[args.stream](
            store.spark, report_dir / store.calls.edition().name
        )
    raise ValueError(f"{args.stream} is not a live report")


def _is_alias(item: object) -> bool:
    return isinstance(item, list) and list(map(type, item)) == [str, str]


def _get_provided_args(args: Namespace, *names: str) -> dict[str, object]:
    return {
        name: getattr(args, name) for name in names if getattr(args, name) is not None
    }


def _get_required_arg(args: Namespace, name: str) -> str:
    if getattr(args, name) is None:
        raise ValueError(f"{_to_cli_flag(name)} is needed for this")
    return getattr(args, name)


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
