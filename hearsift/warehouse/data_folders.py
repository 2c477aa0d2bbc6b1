"""Read data folders and create scratch warehouses to run jobs without modifying the source tables.

A data folder stores each table as `<name>.parquet`. The readers also accept a warehouse location.
"""

from pyspark.sql import DataFrame, SparkSession

from hearsift.operators.execution import new_scratch_path
from hearsift.schema import Table
from hearsift.sources.parquet import read_parquet
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse.store import Warehouse


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data folder or a warehouse."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    if table.name in snapshot.tables:
        return snapshot.read(table)
    return read_parquet(spark, table_path(data_dir, table), table)


def read_feedback_and_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    feedback = read_table(spark, data_dir, RAW_FEEDBACK)
    return feedback, read_table(spark, data_dir, PROCESSED_FEEDBACK)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in the cluster's shared scratch folder."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def shallow_clone(spark: SparkSession, data_dir: str, *tables: Table) -> Warehouse:
    """Clone the given tables from a data folder into a new scratch warehouse.

    The clone is shallow: it references the original files and writes changes elsewhere, so it is
    cheap to create regardless of table size.
    """
    warehouse = create_scratch_warehouse(spark)
    with warehouse.transaction() as transaction:
        for table in tables:
            transaction.attach(table, table_path(data_dir, table))
    return warehouse
