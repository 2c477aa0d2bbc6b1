"""Commands for computing and publishing reports."""

import inspect
from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame

from hearsift.cli.commands import DATABASE, TODAY, CommandGroup, argument
from hearsift.functions.dates import utc_today
from hearsift.plans import queries
from hearsift.plans.dashboard import (
    ALL_CHANNELS,
    CHANNELS,
    DEFAULT_PERIOD,
    DashboardFilter,
)
from hearsift.snapshots.alerts import acknowledge_alerts, refresh_alerts
from hearsift.snapshots.live_views import define_live_views
from hearsift.snapshots.publishing import (
    publish_views,
    refresh_dashboard,
    register_sql_views,
)
from hearsift.snapshots.weekly_summary import (
    build_weekly_summary,
    refresh_weekly_summary,
)
from hearsift.sources.jdbc import append_to_database
from hearsift.sources.parquet import read_parquet
from hearsift.tables import ALERT_ACKS, QUARANTINE
from hearsift.warehouse import Warehouse
from hearsift.warehouse.quarantine import quarantine_summary

commands = CommandGroup()

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}

REPORT_NAME = argument(
    "name", choices=REPORTS, metavar="name", help="one of %(choices)s"
)


def _destination(parser: ArgumentParser) -> None:
    output_group = parser.add_mutually_exclusive_group()
    output_group.add_argument(
        "--rows", type=int, default=50, help="show this many rows"
    )
    output_group.add_argument(
        "--output", help="write all rows as Parquet to this new folder"
    )
    output_group.add_argument(
        "--jdbc", nargs=2, metavar=("URL", "TABLE"), help="append all rows there"
    )


def _output_report(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    elif args.jdbc:
        append_to_database(rows, *args.jdbc)
    else:
        rows.show(args.rows, truncate=False)


@commands(
    REPORT_NAME,
    TODAY,
    argument("--weeks", type=int, default=DEFAULT_PERIOD, help="for dashboard widgets"),
    argument(
        "--channel",
        choices=[ALL_CHANNELS, *CHANNELS],
        default=ALL_CHANNELS,
        help="likewise",
    ),
    _destination,
)
def report(warehouse: Warehouse, args: Namespace) -> None:
    """Run a report against a warehouse or a directory of Parquet tables."""
    query = REPORTS[args.name]
    options = {"today": args.today, "choice": DashboardFilter(args.weeks, args.channel)}
    kwargs = {
        name: options[name]
        for name in inspect.signature(query).parameters
        if name in options
    }
    _output_report(query(warehouse.spark, warehouse.location, **kwargs), args)


@commands(argument("statement"), TODAY, _destination)
def sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run Spark SQL over the stored tables and the six views."""
    register_sql_views(warehouse.snapshot(), args.today or utc_today())
    _output_report(warehouse.spark.sql(args.statement), args)


@commands(_destination)
def refusals(warehouse: Warehouse, args: Namespace) -> None:
    """Count quarantined rows by origin and reason."""
    _output_report(quarantine_summary(warehouse.read(QUARANTINE)), args)


@commands(argument("--rebuild", action="store_true", help="count everything again"))
def summary(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the weekly summary."""
    update_summary = build_weekly_summary if args.rebuild else refresh_weekly_summary
    update_summary(warehouse).groupBy("row_change").count().show()


@commands(
    argument("--acknowledged", help="Parquet data with acknowledgements to apply")
)
def alerts(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh the spike alerts."""
    current_alerts = refresh_alerts(warehouse)
    if args.acknowledged:
        acknowledgements = read_parquet(warehouse.spark, args.acknowledged, ALERT_ACKS)
        current_alerts = acknowledge_alerts(warehouse, acknowledgements)
    current_alerts.groupBy("severity", "is_acknowledged").count().show()


@commands(TODAY, DATABASE)
def views(warehouse: Warehouse, args: Namespace) -> None:
    """Create the six catalog views, which always reflect the current data."""
    define_live_views(warehouse, args.today, args.database)


@commands(
    argument("--output", help="default: the subfolder 'extracts'"), TODAY, DATABASE
)
def publish(warehouse: Warehouse, args: Namespace) -> None:
    """Write BI extracts of the six views, register them in the catalog and print their paths."""
    extracts = publish_views(warehouse, args.today, args.output, args.database)
    for name in sorted(extracts.tables):
        print(name, *extracts.paths(name))


@commands(argument("output", help="the folder that the dashboard reads"), TODAY)
def dashboard(warehouse: Warehouse, args: Namespace) -> None:
    """Write the dashboard datasets and print their paths."""
    datasets = refresh_dashboard(warehouse, args.today or utc_today(), args.output)
    for name in sorted(datasets.tables):
        print(name, *datasets.paths(name))
