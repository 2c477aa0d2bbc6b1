"""Read exports from the archive tables, which hold each file's header and its unparsed records.

The DataFrames have the same columns as `csv_files.read_records` returns, so downstream code works
with either source.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.functions.csv_text import header_names
from hearsift.operators.joins import broadcast_if_small
from hearsift.operators.ranking import with_row_numbers


def read_archived_headers(files_df: DataFrame) -> DataFrame:
    """Return one (file_path, header) row per archived file."""
    return files_df.select("file_path", header_names("header_line").alias("header"))


def read_archived_records(
    files_df: DataFrame, records_df: DataFrame, file_expr: Column
) -> DataFrame:
    """Return the records of the given files, unordered and without record numbers.

    The `file` column is `file_expr`, evaluated once per file from its file_path and header.
    """
    metadata_df = read_archived_headers(files_df).select(
        "file_path", file_expr.alias("file")
    )
    return records_df.join(broadcast_if_small(metadata_df), "file_path")


def first_records_per_file(records_df: DataFrame, limit: int) -> DataFrame:
    """Return the first `limit` records of each file, numbered from 1 in `record_no`.

    Only ids are sorted; the text is joined back for the selected records.
    """
    ids_df = records_df.select("file_path", "record_id")
    ranked_df = with_row_numbers(
        ids_df, ["record_id"], "record_no", within=["file_path"]
    )
    first_ids_df = ranked_df.where(F.col("record_no") <= limit).select(
        "record_id", "record_no"
    )
    return records_df.join(broadcast_if_small(first_ids_df), "record_id")
