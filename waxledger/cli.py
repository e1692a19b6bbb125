"""Load feeds, maintain the stored catalog, and run streaming jobs and queries."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import MISSING, fields
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from waxledger.audit.entries import audit_since
from waxledger.changes.merge import apply_changes
from waxledger.integrity.deletion import delete_keys
from waxledger.integrity.rekeying import rekey
from waxledger.integrity.requests import PARENT_TABLES
from waxledger.plans.deliveries import append_deliveries, upsert_users
from waxledger.plans.load import DeliveryRejectedError, load
from waxledger.plans.reconciliation import table_sizes
from waxledger.plans.validation import IntegrityError, violations
from waxledger.query_index import discover_queries
from waxledger.reports.export import export_reports
from waxledger.reports.suite import ReportParameters, load_and_report
from waxledger.runtime.session import session_builder
from waxledger.schema import FEEDS, PASSWORD_COLUMN
from waxledger.sources.feed_files import MalformedFeedError, read_feeds
from waxledger.sources.landing import landed_log, read_log_stream
from waxledger.sources.store import Store
from waxledger.sources.views import open_views
from waxledger.streaming import auditing, ingest, wishes
from waxledger.upkeep.duplicates import merge_duplicate_albums
from waxledger.upkeep.erasure import erase_users
from waxledger.upkeep.routine import maintain

# Maps each job name to (job function, input log name).
_MAINTENANCE_JOBS = {
    "deliveries": (append_deliveries, "feed_lines"),
    "user-deliveries": (upsert_users, "feed_lines"),
    "changes": (apply_changes, "collection_changes"),
    "deletions": (delete_keys, "key_requests"),
    **{
        f"rekey-{table}": (partial(rekey, table=table), "key_requests")
        for table in PARENT_TABLES
    },
}
_STREAM_JOBS = {
    "feed-ingest": (ingest.feed_ingest, "feed_lines"),
    "owned-merge": (ingest.owned_merge, "collection_changes"),
    "audit-trail": (auditing.audit_trail, "collection_changes"),
    "audit-hourly": (auditing.hourly_counts, "audit_log"),
    "audit-sessions": (auditing.working_sessions, "audit_log"),
    "wish-alerts": (wishes.wish_alerts, "collection_changes"),
    "wishes-fulfilled": (wishes.fulfilled_wishes, "collection_changes"),
    "wish-chart": (wishes.wish_chart, "collection_changes"),
}
_FOLDER_HELP = {
    "feeds": "folder with the six feeds, each as NAME.csv or a subfolder NAME",
    "landing": "folder with the landed Parquet tables",
    "store": "folder of the published tables",
    "output": "a new folder",
    "data": "a landing folder, or a store for queries that read only the catalog",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exit with an error message and status 1 if the input is rejected."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {query.__doc__}")
        return
    try:
        args.run(session_builder().getOrCreate(), args)
    except (MalformedFeedError, DeliveryRejectedError, IntegrityError) as error:
        raise SystemExit(f"nothing was published: {error}") from error


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    feeds = read_feeds(spark, args.feeds, _get_feed_file_names(args))
    table_sizes(load(feeds, Store(spark, args.store), args.strict, args.sorted)).show()


def _run_load_and_report(spark: SparkSession, args: argparse.Namespace) -> None:
    options = (args.strict, _get_feed_file_names(args), args.sorted)
    load_and_report(
        spark, args.feeds, args.store, _get_report_parameters(args), *options
    ).show(truncate=False)


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    catalog = Store(spark, args.store).snapshot().catalog()
    print(*export_reports(catalog, _get_report_parameters(args), args.output), sep="\n")


def _get_report_parameters(args: argparse.Namespace) -> ReportParameters:
    return ReportParameters(
        *[getattr(args, field.name) for field in fields(ReportParameters)]
    )


def _get_feed_file_names(args: argparse.Namespace) -> dict[str, str]:
    overrides = {feed: getattr(args, f"{feed}_file") for feed in FEEDS}
    return {feed: name for feed, name in overrides.items() if name}


def _run_apply(spark: SparkSession, args: argparse.Namespace) -> None:
    job, log_name = _MAINTENANCE_JOBS[args.job]
    store = Store(spark, args.store)
    previous_snapshot = store.snapshot()
    table_sizes(job(store, landed_log(spark, args.landing, log_name))).show()
    if args.audit_as:
        audit_since(store, previous_snapshot, args.audit_as, datetime.now())


def _run_maintenance(spark: SparkSession, args: argparse.Namespace) -> None:
    read_log = partial(landed_log, spark, args.landing)
    change_summary = maintain(
        Store(spark, args.store), read_log, args.run_name, args.actor, datetime.now()
    )
    change_summary.orderBy("stage_no", "table_name").show(
        change_summary.count(), truncate=False
    )


def _run_merge_albums(spark: SparkSession, args: argparse.Namespace) -> None:
    table_sizes(merge_duplicate_albums(Store(spark, args.store))).show()


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    source = Store(spark, args.store)
    requests = landed_log(spark, args.landing, "key_requests")
    change_summary = erase_users(source.snapshot(), requests, Store(spark, args.output))
    change_summary.show(change_summary.count(), truncate=False)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    build_job, log_name = _STREAM_JOBS[args.job]
    job = build_job(read_log_stream(spark, args.landing, log_name))
    store = Store(spark, args.store)
    if args.every:
        job.start(store, args.every).awaitTermination()
    else:
        print(f"caught up at version {job.catch_up(store).version}")


def _run_show(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = Store(spark, args.store).snapshot(args.version)
    if args.table:
        snapshot.read(args.table).drop(PASSWORD_COLUMN).show(truncate=60)
    else:
        print(*sorted(snapshot.tables), sep="\n")


def _run_check(spark: SparkSession, args: argparse.Namespace) -> None:
    violation_rows = violations(Store(spark, args.store).snapshot().catalog()).collect()
    if violation_rows:
        raise SystemExit(
            "\n".join(f"{row.constraint}: {row.n_found}" for row in violation_rows)
        )
    print("all constraints hold")


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    draft = Store(spark, args.store).draft()
    for name, table in draft.base.tables.items():
        if table.patches or len(table.folders) > 1:
            draft.compact(name)
    print(
        f"compacted {len(draft.changed_tables)} tables at version {draft.publish().version}"
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    _write_or_show(discover_queries()[args.name](spark, args.data), args.output)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    open_views(Store(spark, args.store))
    _write_or_show(spark.sql(args.statement), args.output)


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="waxledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, summary: str, *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_FOLDER_HELP[option]
            )
        return subparser

    load_parser = add_command(
        "load", _run_load, "load feed files into a store", "feeds", "store"
    )
    report_parser = add_command(
        "load-and-report",
        _run_load_and_report,
        "load, and publish the reports too",
        "feeds",
        "store",
    )
    _add_load_options(load_parser)
    _add_load_options(report_parser)
    _add_report_options(report_parser)
    _add_report_options(
        add_command(
            "export", _run_export, "write the reports as text", "store", "output"
        )
    )

    apply_parser = add_command(
        "apply", _run_apply, "apply a landed log to the catalog", "landing", "store"
    )
    apply_parser.add_argument("job", choices=_MAINTENANCE_JOBS)
    apply_parser.add_argument(
        "--audit-as", metavar="ACTOR", help="record the effect as this actor"
    )

    maintain_parser = add_command(
        "maintain",
        _run_maintenance,
        "apply all landed logs, audited",
        "landing",
        "store",
    )
    maintain_parser.add_argument(
        "run_name", help="a run of this name goes on where it stopped"
    )
    maintain_parser.add_argument(
        "--actor", required=True, help="who the audit entries name"
    )
    add_command(
        "merge-albums",
        _run_merge_albums,
        "unite albums that differ only in spelling",
        "store",
    )
    add_command(
        "erase",
        _run_erase,
        "copy a store without closed accounts",
        "landing",
        "store",
        "output",
    )

    stream_parser = add_command(
        "stream", _run_stream, "work off a log as a stream", "landing", "store"
    )
    stream_parser.add_argument("job", choices=_STREAM_JOBS)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    show_parser = add_command(
        "show", _run_show, "show a stored table, or list them all", "store"
    )
    show_parser.add_argument("table", nargs="?")
    show_parser.add_argument(
        "--version", type=int, help="look at an earlier version of the store"
    )
    add_command("check", _run_check, "check the stored catalog's constraints", "store")
    add_command(
        "compact", _run_compact, "rewrite tables that lie in many pieces", "store"
    )

    query_parser = add_command("query", _run_query, "run a ready-made query", "data")
    query_parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="a name from 'list'"
    )
    sql_parser = add_command(
        "sql", _run_sql, "run a SQL statement on the catalog's tables", "store"
    )
    sql_parser.add_argument("statement")
    for command_parser in (query_parser, sql_parser):
        command_parser.add_argument(
            "--output", help="write to this new Parquet folder instead of showing"
        )

    subparsers.add_parser("list", help="list the ready-made queries")
    return parser


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--strict", action="store_true", help="fail on any bad row")
    parser.add_argument(
        "--sorted", action="store_true", help="sort the tables, for faster queries"
    )
    for feed in FEEDS:
        parser.add_argument(
            f"--{feed}-file", metavar="NAME", help=f"instead of {feed}.csv"
        )


def _add_report_options(parser: argparse.ArgumentParser) -> None:
    options = parser.add_argument_group("reports", ReportParameters.__doc__)
    for field in fields(ReportParameters):
        flag = "--" + field.name.replace("_", "-")
        if field.default is MISSING:
            options.add_argument(flag, required=True)
        elif isinstance(field.default, tuple):
            options.add_argument(flag, default=field.default, nargs="+")
        else:
            options.add_argument(flag, default=field.default, type=type(field.default))
