"""Spark catalog views that expose warehouse tables to other sessions and SQL clients.

Each view lists its table's current data files and is refreshed by every commit that changes the
table. Views share the catalog's lifetime: they persist with a metastore, and otherwise last until
the application exits.
"""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from hearsift.sources.filesystem import literal_path
from hearsift.tables import RAW_FEEDBACK
from hearsift.warehouse.snapshot import Snapshot

# Bookmark key for the mapping from qualified view names to table names.
CATALOG_VIEWS_KEY = "catalog_views"

_OWNER_PROPERTY = "hearsift.warehouse"


def quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def qualified_name(spark: SparkSession, database: str | None, name: str) -> str:
    """Qualify `name` with an existing database, defaulting to the session's current database."""
    return f"{quote_identifier(database or spark.catalog.currentDatabase())}.{quote_identifier(name)}"


def create_snapshot_view(snapshot: Snapshot, view: str, table: str) -> None:
    """Create or replace a view that reads a table as of `snapshot`."""
    owner = snapshot.location.replace("\\", "\\\\").replace("'", "\\'")
    snapshot.spark.sql(
        f"CREATE OR REPLACE VIEW {view} TBLPROPERTIES ('{_OWNER_PROPERTY}' = '{owner}') "
        f"AS {_build_select_sql(snapshot, table)}"
    )


def refresh_catalog_views(snapshot: Snapshot, changed_tables: Collection[str]) -> None:
    """Refresh the views on `changed_tables` that still exist and are owned by this warehouse."""
    spark = snapshot.spark
    for view, table in snapshot.bookmarks.get(CATALOG_VIEWS_KEY, {}).items():
        if table in changed_tables and spark.catalog.tableExists(view):
            properties = dict(spark.sql(f"SHOW TBLPROPERTIES {view}").collect())
            if properties.get(_OWNER_PROPERTY) == snapshot.location:
                create_snapshot_view(snapshot, view, table)


def _build_select_sql(snapshot: Snapshot, table: str) -> str:
    # The stored `is_processed` flag lags behind the results, so omit it to avoid stale values.
    fields = [
        (quote_identifier(field.name), field.dataType.simpleString())
        for field in StructType.fromJson(snapshot.state(table).schema)
        if (table, field.name) != (RAW_FEEDBACK.name, "is_processed")
    ]
    table_dir = f"{snapshot.location}/{table}/"
    paths_by_root = defaultdict(list)
    for path in snapshot.paths(table):
        root = (
            table_dir if path.startswith(table_dir) else path.rpartition("/")[0] + "/"
        )
        paths_by_root[root].append(
            literal_path(path.removeprefix(root)).replace(",", r"\,")
        )
    if not paths_by_root:
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in fields
        )
        return f"SELECT {null_columns} LIMIT 0"
    columns = ", ".join(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in fields)
    patterns = (
        literal_path(root) + "{" + ",".join(paths) + "}"
        for root, paths in paths_by_root.items()
    )
    return " UNION ALL ".join(
        f"SELECT {columns} FROM parquet.{quote_identifier(p)}" for p in patterns
    )
