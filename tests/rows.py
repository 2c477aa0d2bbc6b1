"""Helpers for building small test tables from default rows and per-test overrides."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from hearsift.plans.common import join_feedback_results
from hearsift.schema import Table
from hearsift.sources.parquet import create_local_df
from hearsift.tables import CUE_TERMS, DATE, PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse import Transaction

NOON = datetime(2025, 5, 5, 12, tzinfo=UTC)

# End date of the realistic and edge-case datasets.
LAST_DAY = date(2025, 6, 29)


def hours_after_noon(hours: float) -> datetime:
    return NOON + timedelta(hours=hours)


def feedback_row(feedback_id: int, **values) -> dict:
    """Build a raw_feedback row."""
    defaults = {
        "source": "manual",
        "raw_text": "fine",
        "ingested_at": NOON,
        "is_processed": False,
    }
    return {
        "feedback_id": feedback_id,
        "feedback_date": "2025-05-05",
        **defaults,
        **values,
    }


def result(processed_id: int, feedback_id: int, **values) -> dict:
    """Build a processed_feedback row."""
    defaults = {"sentiment": "neutral", "topic_label": "Other", "processed_at": NOON}
    return {
        "processed_id": processed_id,
        "feedback_id": feedback_id,
        **defaults,
        **values,
    }


def response_row(response_id: int, feedback_id: int | None, **values) -> dict:
    """Build a model_responses row."""
    defaults = {"sentiment": "neutral", "topic_label": "Other", "responded_at": NOON}
    return {
        "response_id": response_id,
        "feedback_id": feedback_id,
        **defaults,
        **values,
    }


def coerce_types(table: Table, rows: list[dict]) -> list[dict]:
    """Return the rows with strings in date and decimal columns parsed to those types."""
    parsers = {
        field.name: date.fromisoformat if field.data_type == DATE else Decimal
        for field in table.fields
        if field.data_type == DATE or isinstance(field.data_type, DecimalType)
    }
    return [
        row
        | {
            name: parse(row[name])
            for name, parse in parsers.items()
            if _is_string(row, name)
        }
        for row in rows
    ]


def _is_string(row: dict, column: str) -> bool:
    return isinstance(row.get(column), str)


def make_df(spark: SparkSession, table: Table, rows: list[dict]) -> DataFrame:
    return create_local_df(spark, coerce_types(table, rows), table.schema)


def make_pairs(spark: SparkSession, *groups: tuple[int, dict]) -> DataFrame:
    """Build `count` feedback rows per (count, overrides) group, each joined to one result."""
    rows = [overrides for count, overrides in groups for _ in range(count)]
    feedback = [
        feedback_row(row_id, **overrides) for row_id, overrides in enumerate(rows)
    ]
    results = [
        result(row_id, row_id, **overrides) for row_id, overrides in enumerate(rows)
    ]
    return join_feedback_results(
        make_df(spark, RAW_FEEDBACK, feedback),
        make_df(spark, PROCESSED_FEEDBACK, results),
    )


def cue_terms(spark: SparkSession) -> DataFrame:
    cues = [
        ("good", "positive", None),
        ("bad", "negative", None),
        ("the", "stop", None),
        ("refund", "topic", "Billing Issue"),
        ("parcel", "topic", "Shipping / Delivery"),
    ]
    return make_df(
        spark, CUE_TERMS, [dict(zip(CUE_TERMS.columns, cue)) for cue in cues]
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (folder / name).parent.mkdir(exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in order as tuples (scalars for one column), stringifying decimals and dates."""
    collected = [
        tuple(str(value) if type(value) in (Decimal, date) else value for value in row)
        for row in df.select(*columns or "*").collect()
    ]
    return [row[0] for row in collected] if len(columns) == 1 else collected


def sorted_values(df: DataFrame, *columns: str) -> list:
    return values(df.orderBy(*columns or df.columns), *columns)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, object]) -> Iterator[None]:
    """Temporarily set Spark session configs. On exit they are unset, not restored."""
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in changes:
            spark.conf.unset(key)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def capture_write_plans(monkeypatch) -> dict[str, str]:
    """Patch all warehouse writes to record the latest physical plan for each table."""
    plans, original_write = {}, Transaction._write

    def capture_and_write(transaction, table, df, *args):
        plans[table.name] = physical_plan(df)
        return original_write(transaction, table, df, *args)

    monkeypatch.setattr(Transaction, "_write", capture_and_write)
    return plans
