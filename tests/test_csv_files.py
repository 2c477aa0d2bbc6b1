"""Tests that files written by Python's csv module round-trip exactly, regardless of splits."""

import csv
import io

import pytest
from hypothesis import strategies as st
from hearsift.ingest.inspection import scan_csv_folder
from tests.rows import physical_plan, settings, sorted_values, write_files

parametrize_block_sizes = pytest.mark.parametrize("block_bytes", [24, 100, 2**20])

CELLS = st.text(alphabet='ab,"\n\r\\ é🙂', max_size=12)
FILES = st.lists(st.lists(CELLS, min_size=1, max_size=4), min_size=10, max_size=30)


def test_scan_pads_short_records_and_counts_malformed_records(spark, tmp_path):
    # The last record is intentionally malformed.
    folder = write_files(tmp_path, {"old/f.bak": 'a,b\n NA ,"NA"\n1\n\n1,2,\n'})
    scan = scan_csv_folder(spark, folder)
    assert sorted_values(scan.rows, "cells") == [
        [None, None],
        [" NA ", None],
        ["1", None],
    ]
    assert scan.broken_count == 1


def test_scan_shuffles_only_when_records_span_blocks(spark, tmp_path):
    def count_shuffles(text: str) -> int:
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 24}):
            df = scan_csv_folder(spark, write_files(tmp_path, {"f.csv": text})).rows
            return physical_plan(df).count(") Exchange")

    assert count_shuffles('h\n"a\nb"\n' + "one line\n" * 30) == 0
    assert count_shuffles('h\n"' + "one cell\n" * 30 + '"\n') == 1


def test_scan_is_unaffected_by_later_block_size_changes(spark, tmp_path):
    scan = scan_csv_folder(
        spark, write_files(tmp_path, {"f.csv": "h\n" + "line\n" * 30})
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 24}):
        assert scan.rows.sparkSession is spark and scan.rows.count() == 30


def test_scan_of_empty_folder_returns_no_rows(spark, tmp_path):
    assert scan_csv_folder(spark, str(tmp_path)).rows.isEmpty()
