"""Commands for table maintenance."""

from argparse import Namespace
from datetime import timedelta

from hearsift.cli.commands import CommandGroup, argument
from hearsift.maintenance import compaction, deletion, tidying
from hearsift.sources.parquet import read_parquet
from hearsift.streaming.enrichment import LATEST_RESPONSES
from hearsift.streaming.reports import KEYWORD_COUNTS
from hearsift.tables import DELETE_REQUESTS, HISTORY_TABLES, LOADED_FILES, QUARANTINE
from hearsift.warehouse import Warehouse

commands = CommandGroup()

GROWING_TABLES = {
    table.name: table
    for table in (
        *HISTORY_TABLES,
        QUARANTINE,
        LOADED_FILES,
        KEYWORD_COUNTS.table,
        LATEST_RESPONSES.table,
    )
}


@commands(argument("requests", help="Parquet data with the feedback_id of each item"))
def delete(warehouse: Warehouse, args: Namespace) -> None:
    """Delete feedback together with its results."""
    requests = read_parquet(warehouse.spark, args.requests, DELETE_REQUESTS)
    deletion.delete_feedback(warehouse, requests)


@commands()
def dedupe(warehouse: Warehouse, args: Namespace) -> None:
    """Deduplicate feedback, keeping the first copy of each item."""
    print(f"deleted {deletion.delete_duplicate_feedback(warehouse).count()} copies")


@commands()
def keep_latest(warehouse: Warehouse, args: Namespace) -> None:
    """Deduplicate results, keeping the latest for each item."""
    print(f"{tidying.deduplicate_results(warehouse).count()} results remain")


@commands()
def correct_flags(warehouse: Warehouse, args: Namespace) -> None:
    """Reconcile each item's processed flag with whether it has a result."""
    changed = tidying.reconcile_processed_flags(warehouse).where(
        "was_processed != is_processed"
    )
    print(f"corrected {changed.count()} flags")


@commands(
    argument("tables", nargs="+", choices=GROWING_TABLES),
    argument("--file-mb", type=int, default=128, help="the size of file to aim at"),
)
def compact(warehouse: Warehouse, args: Namespace) -> None:
    """Compact each table's small files into sorted files of the target size."""
    tables = [GROWING_TABLES[name] for name in dict.fromkeys(args.tables)]
    for stats in compaction.compact_tables(warehouse, tables, args.file_mb * 2**20):
        print(
            f"{stats.table_name}: {stats.rows_before} rows in {stats.files_before} files, "
            f"now {stats.rows_after} rows in {stats.files_after} files"
        )


@commands(
    argument(
        "--days", type=float, default=7, help="least age; longer than any job runs"
    )
)
def unused(warehouse: Warehouse, args: Namespace) -> None:
    """List orphaned files and directories that no table references."""
    for path in warehouse.unused_paths(older_than=timedelta(days=args.days)):
        print(path)
