"""Read and write relational database tables. The JDBC driver JAR must be on the classpath."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hearsift.schema import Table


def read_database_table(
    spark: SparkSession,
    url: str,
    table: Table,
    table_name: str | None = None,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the database table `table_name` (default: `table.name`) with the schema of `table`.

    The read is partitioned by id range and runs over multiple connections in parallel.
    """
    table_name = table_name or table.name
    id_column = table.id_column
    jdbc_props = dict(properties or {})
    bounds_query = f"(SELECT min({id_column}) AS low, max({id_column}) AS high FROM {table_name}) span"
    min_id, max_id = spark.read.jdbc(url, bounds_query, properties=jdbc_props).first()
    df = spark.read.option("fetchsize", 10_000).jdbc(
        url,
        table_name,
        id_column,
        min_id or 0,
        max_id or 0,
        connections,
        properties=jdbc_props,
    )
    return table.conform(df)


def append_to_database(
    df: DataFrame,
    url: str,
    table_name: str,
    connections: int = 16,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Append rows to a database table over a limited number of connections.

    Each connection commits independently, so a retried task can insert duplicates. The target
    table should have a unique constraint to reject them.
    """
    writer = df.write.options(numPartitions=connections, batchsize=10_000)
    writer.jdbc(url, table_name, mode="append", properties=dict(properties or {}))
