"""Tests for calls to Spark's JDBC reader and writer. Both are mocked, so no database is needed."""

from pyspark.sql import DataFrameReader, DataFrameWriter

from hearsift.sources.jdbc import append_to_database, read_database_table
from hearsift.tables import RUN_LOG


def test_read_partitions_by_id_range_and_conforms_to_schema(spark, monkeypatch):
    calls = []

    def fake_jdbc(reader, url, table, *partition_args, properties):
        calls.append((table, *partition_args))
        return spark.sql("SELECT 3 AS run_id" if partition_args else "SELECT 3, 900")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = read_database_table(spark, "jdbc:none", RUN_LOG, "old_runs", connections=4)
    assert calls[-1] == ("old_runs", "run_id", 3, 900, 4)
    assert df.schema.simpleString() == RUN_LOG.schema.simpleString()


def test_write_uses_append_mode(spark, monkeypatch):
    modes = []
    monkeypatch.setattr(
        DataFrameWriter, "jdbc", lambda *_, mode, properties: modes.append(mode)
    )
    append_to_database(spark.range(1), "jdbc:none", "weekly_summary")
    assert modes == ["append"]
