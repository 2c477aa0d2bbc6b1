"""Tests for warehouse transactions, ID assignment, setup and the run log."""

import pytest

from hearsift.maintenance.compaction import compact_tables
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK, RUN_LOG
from hearsift.warehouse.data_folders import read_table, shallow_clone
from tests.rows import make_df, result, values


def make_input_df(spark, num_rows: int, partitions: int = 1):
    return spark.range(num_rows, numPartitions=partitions).selectExpr(
        "'yelp' source", "'hi' raw_text"
    )


def test_defaults_fill_missing_columns_but_not_nulls(spark):
    results_df = make_df(spark, PROCESSED_FEEDBACK, [result(1, 1)])
    assert values(PROCESSED_FEEDBACK.conform(results_df), "processing_version") == [
        None
    ]
    missing_column_df = results_df.drop("processing_version")
    assert values(
        PROCESSED_FEEDBACK.conform(missing_column_df), "processing_version"
    ) == ["v1.0"]


def test_append_to_shallow_clone_does_not_modify_source(spark, odd_data):
    original_count = read_table(spark, odd_data, RAW_FEEDBACK).count()
    clone = shallow_clone(spark, odd_data, RAW_FEEDBACK)
    with clone.transaction() as transaction:
        transaction.append(RAW_FEEDBACK, make_input_df(spark, 1))
    assert read_table(spark, clone.location, RAW_FEEDBACK).count() == original_count + 1
    assert read_table(spark, odd_data, RAW_FEEDBACK).count() == original_count
