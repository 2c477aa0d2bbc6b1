"""Create the warehouse, migrate existing data into it, and audit its contents."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.operators.execution import checkpoint_with_metric, run_in_parallel
from hearsift.operators.rules import audit_table
from hearsift.schema import Table
from hearsift.tables import WAREHOUSE_TABLES
from hearsift.warehouse.snapshot import Snapshot
from hearsift.warehouse.store import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SetupReport:
    """The tables created during setup and the `stored_violations` found in the migrated rows."""

    created: list[str]
    violations: DataFrame | None = None
    violation_count: int = 0


def initialize_warehouse(
    warehouse: Warehouse, history: Mapping[str, DataFrame] | None = None
) -> SetupReport:
    """Create missing tables and backfill them from `history`, which is keyed by table name.

    Existing tables are skipped, so this is idempotent. Historical data is sorted but otherwise
    migrated unchanged: rows that violate a rule are reported, not rejected.
    """
    history = history or {}
    with warehouse.transaction() as transaction:
        missing_tables = [
            table for table in WAREHOUSE_TABLES if table.name not in transaction.tables
        ]
        backfill_tables = [table for table in missing_tables if table.name in history]
        for table in missing_tables:
            transaction.create(table)
        backfills = [
            (table, table.in_ranges(history[table.name])) for table in backfill_tables
        ]
        run_in_parallel(
            warehouse.spark, *(partial(transaction.append, *args) for args in backfills)
        )
    created = [table.name for table in missing_tables]
    if not backfill_tables:
        return SetupReport(created)
    violations, count = checkpoint_with_metric(
        stored_violations(transaction, backfill_tables), F.count("*")
    )
    if count:
        log.warning(
            "the history breaks %d rules, for example %s", count, violations.take(3)
        )
    return SetupReport(created, violations, count)


def stored_violations(
    snapshot: Snapshot, tables: Sequence[Table] = WAREHOUSE_TABLES
) -> DataFrame:
    """Return key, foreign key and rule violations as (table_name, row_id, column_name, rule)."""
    dfs_by_table = {table.name: snapshot.read(table) for table in WAREHOUSE_TABLES}
    return reduce(
        DataFrame.union, (audit_table(table, dfs_by_table) for table in tables)
    )


def column_inventory(snapshot: Snapshot) -> DataFrame:
    """Return one row per column of every table, with its ordinal position and non-null count."""

    def profile_table(table_name: str) -> DataFrame:
        df = snapshot.read(table_name)
        column_exprs = [
            f"struct('{column}' AS column_name, {position} AS column_no, "
            f"count(`{column}`) AS non_null_count)"
            for position, column in enumerate(df.columns, start=1)
        ]
        counts_df = df.selectExpr(f"array({', '.join(column_exprs)}) AS columns")
        return counts_df.select(
            F.lit(table_name).alias("table_name"), F.inline("columns")
        )

    return reduce(DataFrame.union, map(profile_table, snapshot.tables))
