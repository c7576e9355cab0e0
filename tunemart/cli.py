"""Run the jobs from the command line. Each prints its whole report, or exits with 1 to refuse."""

import argparse
import csv
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tunemart.errors import CheckFailedError, MissingColumnsError
from tunemart.plans import batch, deliveries, export, layers, marts, purge, validation
from tunemart.plans.mart_versions import VERSIONS
from tunemart.queries.catalogue import QUERIES
from tunemart.rules import Rules
from tunemart.schema import EVENT_SCHEMA, LIKE_SCHEMA
from tunemart.session import build_session
from tunemart.sources import logs, tables
from tunemart.sources.store import TableStore, write_layer
from tunemart.streaming import events, metrics, users
from tunemart.streaming.runtime import read_stream

Arguments = argparse.Namespace

_STREAMS = {
    "valid-events": events.land_valid_events,
    "velocity-alerts": events.raise_velocity_alerts,
    "daily-metrics": metrics.track_daily_metrics,
    "tier-traffic": metrics.track_tier_traffic,
    "latest-state": users.track_latest_state,
    "user-segments": users.track_user_segments,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.rules = Rules(**dict(args.rule))
    except ValueError as error:
        parser.error(str(error))
    try:
        report = args.command(build_session(args.master), args)
    except (CheckFailedError, MissingColumnsError, FileNotFoundError) as error:
        print(f"tunemart: {error}", file=sys.stderr)
        return 1
    if report is not None and args.save:
        write_layer(report, args.save)
    elif report is not None:
        printer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
        printer.writerow(report.columns)
        printer.writerows(report.toLocalIterator())
    return 0


def _run(spark: SparkSession, args: Arguments) -> DataFrame:
    """Build all layers, marts and CSV exports from a raw log."""
    return batch.run_pipeline(
        spark, args.input, args.output_dir, args.rules, args.by_week
    )


def _build_state(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the transitions and both snapshots from the clean layer in the same folder."""
    store = TableStore(spark, args.output_dir)
    return marts.summarize_table(layers.build_preference_state(store, args.rules))


def _build_marts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the four marts of a stored clean layer."""
    return marts.build_marts(
        spark, args.input, args.output_dir, args.period_seconds, args.rules
    )


def _build_like_marts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the three narrow marts of a likes-only or full log."""
    return marts.build_like_marts(spark, args.input, args.output_dir, args.rules)


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Validate published marts against the log they were built from."""
    return validation.validation_report(
        spark, args.input, args.marts_dir, args.version, args.rules, args.limit_size
    )


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Export the published marts as CSV."""
    published = TableStore(spark, args.marts_dir)
    exports = TableStore(spark, args.output_dir)
    export.export_marts(published, exports)
    return export.export_report(published, exports)


def _dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show the dashboard's figures from the published marts."""
    return marts.refresh_dashboard(TableStore(spark, args.marts_dir))


def _alerts(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rate each day of the published daily mart against the days before it."""
    return marts.monitor_daily_metrics(TableStore(spark, args.marts_dir))


def _deliver(spark: SparkSession, args: Arguments) -> DataFrame:
    """Take in deliveries, and update the clean layer, the state tables and the marts."""
    if args.start_from:
        store = TableStore(spark, args.output_dir)
        deliveries.start_log(store, logs.scan_events(spark, args.start_from))
    return deliveries.deliver(spark, args.input, args.output_dir, args.rules)


def _purge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove the accounts in a Parquet table of uid from all stored tables."""
    accounts = logs.read_parquet(spark, args.accounts)
    logs.require_columns(accounts, ["uid"])
    return purge.purge_accounts(accounts, args.input, args.output_dir, args.rules)


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Work pending patches into the state and live tables, so that other tools see them."""
    store = TableStore(spark, args.output_dir)
    for table in (
        *tables.STATE_TABLES,
        events.ALERTS,
        users.LATEST_STATE,
        users.USER_SEGMENTS,
    ):
        store.compact(table)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Keep a live table current from a folder of arriving files."""
    job = _STREAMS[args.job]
    store = TableStore(spark, args.output_dir)
    schema = LIKE_SCHEMA if job is users.track_user_segments else EVENT_SCHEMA
    stream = read_stream(spark, args.input, schema, args.files_per_batch)
    tiers = (
        [store.read(tables.CONTENT_MART)] if job is metrics.track_tier_traffic else []
    )
    job(
        stream, store, *tiers, rules=args.rules, interval=args.interval
    ).awaitTermination()


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a ready-made query, with the default rules, on a data folder."""
    return QUERIES[args.name](spark, args.data_dir)


def _rule(text: str) -> tuple[str, int | float]:
    name, _, value = text.partition("=")
    types = {field.name: type(field.default) for field in fields(Rules)}
    if name not in types:
        raise argparse.ArgumentTypeError(
            f"unknown rule {name!r}; choose from {', '.join(types)}"
        )
    return name, types[name](value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunemart", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rule",
        type=_rule,
        action="append",
        default=[],
        help="NAME=VALUE to change a threshold",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *paths: str) -> argparse.ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        options = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        for path in paths:
            options.add_argument(path, required=True, metavar="PATH")
        options.add_argument(
            "--save", metavar="PATH", help="write the report as Parquet instead"
        )
        return options

    options = add(_run, "--input", "--output-dir")
    options.add_argument(
        "--by-week", action="store_true", help="store the clean layer by week"
    )
    add(_build_state, "--output-dir")
    options = add(_build_marts, "--input", "--output-dir")
    options.add_argument(
        "--period-seconds", type=int, default=marts.MART_COMMAND_PERIOD_SECONDS
    )
    add(_build_like_marts, "--input", "--output-dir")
    options = add(_validate, "--input", "--marts-dir")
    options.add_argument("--version", choices=VERSIONS, default="v2")
    options.add_argument(
        "--limit-size", action="store_true", help="enforce the size limit of v1"
    )
    add(_export, "--marts-dir", "--output-dir")
    add(_dashboard, "--marts-dir")
    add(_alerts, "--marts-dir")
    add(_purge, "--accounts", "--input", "--output-dir")
    add(_compact, "--output-dir")
    options = add(_deliver, "--input", "--output-dir")
    options.add_argument(
        "--start-from", metavar="PATH", help="the raw log, on the first call"
    )
    options = add(_stream, "--input", "--output-dir")
    options.add_argument("job", choices=_STREAMS)
    options.add_argument(
        "--interval", help="such as '5 minutes'; by default, stop when caught up"
    )
    options.add_argument("--files-per-batch", type=int)
    options = add(_query, "--data-dir")
    options.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    return parser
