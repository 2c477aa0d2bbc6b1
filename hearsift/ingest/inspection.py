"""Inspect exports without loading them into the warehouse."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearsift.ingest.layouts import build_read_plan
from hearsift.ingest.normalize import cells_as_text, parse_records, with_cells
from hearsift.sources.archive import read_archived_records, first_records_per_file
from hearsift.sources.csv_files import read_csv_files
from hearsift.sources.filesystem import FileSystem

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvScan:
    """The (file_path, cells) of every well-formed record, and the count of malformed records.

    Files with an unclosed quote yield no rows; `unclosed` maps each to the offending record number.
    """

    rows: DataFrame
    broken_count: int
    unclosed: dict[str, int]


def scan_csv_folder(spark: SparkSession, folder: str) -> CsvScan:
    """Recursively read every file in a folder as CSV, regardless of name, extension or layout."""
    file_system = FileSystem(spark, folder)
    files = file_system.files(folder, recursive=True)
    read_plan = F.struct(F.size("header").alias("width"))
    read_result = read_csv_files(spark, files, file_system.qualify(folder), read_plan)
    split_records = with_cells(read_result.records.where("record_no > 0"))
    malformed_count = split_records.where("is_broken").count()
    if malformed_count:
        log.warning("left out %d broken records in %s", malformed_count, folder)
    for file_path, record_no in read_result.unclosed.items():
        log.warning(
            "left out %s, whose record %d has an unclosed quote", file_path, record_no
        )
    return CsvScan(cells_as_text(split_records), malformed_count, read_result.unclosed)


def trial_load_sizes(
    files: DataFrame, records: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Count the records a load would read and keep, for each archived file and record limit."""
    max_rows = F.explode(F.lit(list(limits))).alias("max_rows")
    sizes = (
        parse_records(
            read_archived_records(
                files, first_records_per_file(records, max(limits)), build_read_plan()
            )
        )
        .select("file_path", "record_no", "kind", F.length("raw_text").alias("length"))
        .select("*", max_rows)
        .where("record_no <= max_rows")
        .groupBy("file_path", "max_rows")
        .agg(
            F.count("*").alias("records_read"),
            F.expr("count_if(kind = 'row') AS rows_kept"),
            F.expr("sum(length) FILTER (WHERE kind = 'row') AS text_chars"),
        )
    )
    file_limits = files.select("file_path", max_rows)
    return file_limits.join(sizes, ["file_path", "max_rows"], "left").fillna(0)
