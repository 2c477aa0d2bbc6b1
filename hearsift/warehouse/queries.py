"""Run warehouse setup against a data folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from hearsift.tables import HISTORY_TABLES
from hearsift.warehouse.data_folders import create_scratch_warehouse, read_table
from hearsift.warehouse.setup import column_inventory, initialize_warehouse


def warehouse_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a migration: initialize a warehouse twice and count non-null values per column."""
    warehouse = create_scratch_warehouse(spark)
    history = {
        table.name: read_table(spark, data_dir, table) for table in HISTORY_TABLES
    }
    initialize_warehouse(warehouse, history)
    initialize_warehouse(warehouse, history)
    return column_inventory(warehouse.snapshot())
