"""Read Parquet tables outside the warehouse and create small DataFrames from Python data."""

from collections.abc import Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearsift.schema import Table
from hearsift.sources.filesystem import literal_path


def read_parquet(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a Parquet file or directory using the table's declared schema."""
    return spark.read.schema(table.schema).parquet(literal_path(path))


def create_local_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame. Using Arrow embeds the rows in the plan, avoiding Python workers."""
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
