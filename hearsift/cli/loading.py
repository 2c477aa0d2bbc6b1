"""Commands for warehouse setup and feedback ingestion."""

import json
from argparse import Namespace
from contextlib import nullcontext
from pathlib import Path

from pyspark.sql import DataFrame

from hearsift.cli.commands import TRIGGERED_BY, CommandGroup, argument
from hearsift.ingest.exports import TRIAL_MAX_ROWS, LoadOptions, load_exports
from hearsift.ingest.layouts import BUILT_IN_LAYOUTS, Layout
from hearsift.ingest.reports import LoadFailed, LoadReport
from hearsift.ingest.staged import load_staged
from hearsift.schema import Table
from hearsift.sources.jdbc import read_database_table
from hearsift.sources.parquet import read_parquet
from hearsift.tables import HISTORY_TABLES, RUN_LOG, STAGED_FEEDBACK
from hearsift.warehouse import Warehouse
from hearsift.warehouse.data_folders import read_table
from hearsift.warehouse.runs import logged_run
from hearsift.warehouse.setup import initialize_warehouse

commands = CommandGroup()


def _load_layouts(path: str) -> tuple[Layout, ...]:
    custom_layouts = [
        Layout(**fields) for fields in json.loads(Path(path).read_text("utf-8"))
    ]
    return (*custom_layouts, *BUILT_IN_LAYOUTS)


LAYOUTS = argument(
    "--layouts",
    type=_load_layouts,
    default=BUILT_IN_LAYOUTS,
    help="a JSON list of your own layouts, which are tried before the built-in ones",
)


@commands(
    argument(
        "--history", help="a data folder or JDBC URL with feedback, results and runs"
    ),
    argument(
        "--runs-table", help="the database's name for the run log, if it is not run_log"
    ),
)
def setup(warehouse: Warehouse, args: Namespace) -> None:
    """Create missing tables and backfill them with historical data."""

    def read_history(table: Table) -> DataFrame:
        if not args.history.startswith("jdbc:"):
            return read_table(warehouse.spark, args.history, table)
        name = args.runs_table if table == RUN_LOG else None
        return read_database_table(warehouse.spark, args.history, table, name)

    history = {
        table.name: read_history(table) for table in HISTORY_TABLES if args.history
    }
    report = initialize_warehouse(warehouse, history)
    print(
        f"created {len(report.created)} tables; {report.violation_count} rules are broken"
    )


@commands(
    argument("path", help="a CSV file, or a folder of them"),
    argument("--layout", help="read all files under this layout, whatever their names"),
    LAYOUTS,
    argument(
        "--max-rows",
        type=int,
        nargs="?",
        const=TRIAL_MAX_ROWS,
        help=f"take only the first records of each file; {TRIAL_MAX_ROWS} without a number",
    ),
    argument(
        "--quarantine", action="store_true", help="set bad records aside and carry on"
    ),
    argument(
        "--resume", action="store_true", help="leave out files that were loaded before"
    ),
    argument(
        "--dry-run", action="store_true", help="check and preview, but write nothing"
    ),
    TRIGGERED_BY,
)
def ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Load CSV exports."""
    options = LoadOptions(args.layouts, args.max_rows, args.quarantine, args.resume)
    try:
        with (
            nullcontext() if args.dry_run else logged_run(warehouse, args.triggered_by)
        ):
            report = load_exports(
                warehouse, args.path, options, layout=args.layout, dry_run=args.dry_run
            )
    except LoadFailed as error:
        _show_load_report(error.report)
        raise
    _show_load_report(report)


def _show_load_report(report: LoadReport) -> None:
    report.outcomes().show(len(report.files), truncate=False)


@commands(argument("path", help="Parquet data with the staged rows"), TRIGGERED_BY)
def ingest_staged(warehouse: Warehouse, args: Namespace) -> None:
    """Load rows staged by an upstream system."""
    with logged_run(warehouse, args.triggered_by):
        load_staged(
            warehouse, read_parquet(warehouse.spark, args.path, STAGED_FEEDBACK)
        )
