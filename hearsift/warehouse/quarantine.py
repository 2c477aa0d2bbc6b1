"""Quarantine rejected rows with their rejection reasons so they can be fixed and resubmitted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.operators.joins import exclude_matching_keys
from hearsift.operators.rules import VIOLATIONS
from hearsift.tables import QUARANTINE
from hearsift.warehouse.transaction import Transaction


def quarantine(
    transaction: Transaction,
    rejected_df: DataFrame,
    origin: Column,
    position_col: str,
    content: Column | None = None,
    once: bool = False,
) -> int:
    """Append rejected rows to the quarantine table and return the number written.

    `origin` and `position_col` identify where a row came from. `content` is the payload to store,
    by default all of the row's data columns as JSON. If `once` is set, rows whose origin and
    position are already quarantined are skipped.
    """
    if content is None:
        content = F.to_json(F.struct(*rejected_df.drop(VIOLATIONS).columns))
    quarantine_df = rejected_df.select(
        origin.alias("origin"),
        F.col(position_col).alias("position"),
        F.split(VIOLATIONS, ",").alias("reasons"),
        content.alias("content"),
    )
    if once and transaction.paths(QUARANTINE):
        quarantine_df = exclude_matching_keys(
            quarantine_df, transaction.read(QUARANTINE), ["origin", "position"]
        )
    return transaction.append(QUARANTINE, quarantine_df).count


def quarantine_summary(quarantine_df: DataFrame) -> DataFrame:
    """Count quarantined rows by origin and reason."""
    return (
        quarantine_df.select("origin", F.explode("reasons").alias("reason"))
        .groupBy("origin", "reason")
        .agg(F.count("*").alias("row_count"))
    )
