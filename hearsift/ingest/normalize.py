"""Normalize CSV records of any layout into canonical feedback rows.

Each record holds its file's read plan (see `layouts.build_read_plan`) in the `file` column, so all
files and layouts are processed by the same expressions, without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.functions.csv_text import (
    MISSING_MARKERS,
    cell_value,
    has_unclosed_quote,
    split_cells,
)
from hearsift.functions.parsing import (
    null_if_out_of_range,
    parse_date,
    parse_epoch_date,
    parse_number,
    parse_tenths,
)
from hearsift.functions.text import is_blank
from hearsift.ingest.layouts import MAPPED_COLUMNS
from hearsift.operators.execution import with_columns_once
from hearsift.operators.rules import VIOLATIONS, row_violations
from hearsift.tables import RAW_FEEDBACK

# Maximum text length, in characters, stored in the feedback table.
MAX_TEXT_LENGTH = 10_000

# Check the byte length first: it takes constant time and avoids counting characters for most texts.
_IS_TOO_LONG = f"octet_length(raw_text_cell) > {MAX_TEXT_LENGTH} AND length(raw_text_cell) > {MAX_TEXT_LENGTH}"
_TRUNCATED_TEXT = f"left(raw_text_cell, {MAX_TEXT_LENGTH})"

FEEDBACK_COLUMNS = ("source", *MAPPED_COLUMNS)


def with_cells(records: DataFrame) -> DataFrame:
    """Add `cells` and `is_broken`, which flags extra cells or an unclosed quote in the last one."""
    has_extra_cells = F.size("cells") > F.col("file.width")
    split_records = records.withColumn("cells", split_cells("record_text"))
    return with_columns_once(
        split_records,
        is_broken=has_extra_cells | has_unclosed_quote(F.element_at("cells", -1)),
    )


def cells_as_text(split_records: DataFrame) -> DataFrame:
    """Return well-formed records from `with_cells`, with one string or null per header column."""
    padding = F.array_repeat(
        F.lit(None).cast("string"), F.col("file.width") - F.size("cells")
    )
    values = F.concat(
        F.transform("cells", lambda cell: cell_value(cell, MISSING_MARKERS)), padding
    )
    return split_records.where("NOT is_broken").select(
        "file_path", values.alias("cells")
    )


def parse_records(
    records: DataFrame, null_values: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Add the `FEEDBACK_COLUMNS` and `kind`, which is `broken`, `blank` (no text) or `row`.

    Values are meaningful only when `kind` is `row`. `rating` is rounded to its stored scale. Raw
    cell values are preserved in columns with the suffix `_cell`.
    """
    cell_indices = F.array(*(f"file.{name}" for name in MAPPED_COLUMNS))
    mapped_cells = F.transform(
        cell_indices, lambda i: cell_value(F.get("cells", i), null_values)
    )
    mapped_records = (
        with_cells(records)
        .withColumn("cells", mapped_cells)
        .selectExpr(
            "*",
            *(f"cells[{i}] AS {name}_cell" for i, name in enumerate(MAPPED_COLUMNS)),
        )
    )
    kind = F.when(F.col("is_broken"), "broken").when(is_blank("raw_text_cell"), "blank")
    typed_records = with_columns_once(
        mapped_records, kind=kind.otherwise("row")
    ).select(
        "*",
        "file.source",
        F.expr("source_id_cell AS source_id"),
        F.expr(f"if({_IS_TOO_LONG}, {_TRUNCATED_TEXT}, raw_text_cell) AS raw_text"),
        parse_tenths("rating_cell").alias("rating"),
        F.expr("author_cell AS author"),
        _parse_day("feedback_date_cell").alias("feedback_date"),
        F.expr("product_name_cell AS product_name"),
    )
    return typed_records.withColumn(
        "feedback_date", null_if_out_of_range(F.col("feedback_date"))
    )


def _parse_day(date_col: str) -> Column:
    custom_date = F.try_to_timestamp(F.trim(date_col), F.col("file.date_format")).cast(
        "date"
    )
    return (
        F.when(F.col("file.epoch_dates"), parse_epoch_date(date_col))
        .when(F.isnotnull("file.date_format"), custom_date)
        .otherwise(parse_date(date_col))
    )


def normalize_records(records: DataFrame) -> DataFrame:
    """Return feedback rows without validating, deduplicating or rounding ratings."""
    return (
        parse_records(records)
        .where("kind = 'row'")
        .withColumn("rating", parse_number("rating_cell"))
        .select("file_path", *FEEDBACK_COLUMNS)
    )


def validate_records(
    records: DataFrame, null_values: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Parse numbered records and validate them against the feedback rules.

    Header records get the kind `header`. `record_text` is kept only for records with violations.
    """
    violations = (
        F.when(F.expr("kind = 'row'"), row_violations(RAW_FEEDBACK, FEEDBACK_COLUMNS))
        .when(F.expr("kind = 'broken'"), "record:broken")
        .otherwise("")
    )
    return (
        parse_records(records, null_values)
        .withColumn("kind", F.expr("if(record_no > 0, kind, 'header')"))
        .withColumn(VIOLATIONS, violations)
        .selectExpr(
            "file_path",
            "bigint(record_no) AS record_no",
            "file.name AS layout",
            "kind",
            *FEEDBACK_COLUMNS,
            VIOLATIONS,
            f"if({VIOLATIONS} != '', record_text, NULL) AS record_text",
            "file.raw_text >= 0 AS has_text_column",
            f"{_IS_TOO_LONG} AS was_cut",
            "rating_cell IS NOT NULL AND rating IS NULL AS has_bad_rating",
            "feedback_date_cell IS NOT NULL AND feedback_date IS NULL AS has_bad_date",
        )
    )


def profile_files(validated_records: DataFrame) -> DataFrame:
    """Compute per-file data quality counts from the output of `validate_records`.

    The last four counts include only records of kind `row`.
    """
    count_conditions = {
        "record_count": "kind != 'header'",
        "broken_count": "kind = 'broken'",
        "blank_count": "kind = 'blank'",
        "would_insert": "kind = 'row'",
        "invalid_count": f"kind = 'row' AND {VIOLATIONS} != ''",
        "cut_count": "kind = 'row' AND was_cut",
        "bad_rating_count": "kind = 'row' AND has_bad_rating",
        "bad_date_count": "kind = 'row' AND has_bad_date",
    }
    return validated_records.groupBy("file_path", "layout", "has_text_column").agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in count_conditions.items()
        )
    )
