"""Maintain the weekly_summary table.

Rounded rates and the top topic are not additive, so the job also stores the underlying totals per
week, source and topic. An incremental refresh then reads only new results, including late-arriving
ones for any earlier week.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import most_common_label
from hearsift.operators.rules import find_duplicate_keys
from hearsift.plans.common import filter_dated, join_feedback_results
from hearsift.plans.trends import (
    COUNT_COLUMNS,
    TOTALS_FIELDS,
    sentiment_rates,
    sentiment_totals,
    totals_sum_exprs,
)
from hearsift.schema import Field, Table
from hearsift.snapshots.progress import (
    new_results_predicate,
    read_new_pairs,
    results_bookmark,
)
from hearsift.tables import (
    DATE,
    PROCESSED_FEEDBACK,
    RAW_FEEDBACK,
    STRING,
    WEEKLY_SUMMARY,
)
from hearsift.warehouse import Snapshot, Transaction, Warehouse

_GRAIN = ("week_start", "source", "topic_label")

WEEKLY_TOTALS = Table(
    "weekly_totals",
    (
        Field("week_start", DATE),
        Field("source", STRING),
        Field("topic_label", STRING),
        *TOTALS_FIELDS,
    ),
)


def build_weekly_summary(
    warehouse: Warehouse, processed_before: datetime | None = None
) -> DataFrame:
    """Rebuild and store the summary from all results, or from those before `processed_before`.

    Returns the table with a `row_change` of `inserted`, `updated` or `unchanged`. Existing rows
    keep their summary_id, and unchanged rows also keep their computed_at.
    """
    with warehouse.transaction() as transaction:
        results_df = transaction.read(PROCESSED_FEEDBACK)
        if processed_before:
            results_df = results_df.where(F.col("processed_at") < processed_before)
        return _store(
            transaction, _compute_totals(transaction, results_df), processed_before
        )


def refresh_weekly_summary(warehouse: Warehouse) -> DataFrame:
    """Refresh the summary incrementally. Returns the same output as `build_weekly_summary`.

    Falls back to a full refresh if results were deleted or replaced since the last run.
    """
    with warehouse.transaction() as transaction:
        results_df = transaction.read(PROCESSED_FEEDBACK)
        bookmark = transaction.bookmarks.get(WEEKLY_SUMMARY.name)
        is_new = new_results_predicate(transaction, bookmark)
        if is_new is None:
            return _store(transaction, _compute_totals(transaction, results_df))
        if bookmark["processed_before"]:
            is_new |= F.col("processed_at") >= datetime.fromisoformat(
                bookmark["processed_before"]
            )
        delta_df = sentiment_totals(
            filter_dated(read_new_pairs(transaction, is_new)), *_GRAIN
        )
        totals_df = transaction.read(WEEKLY_TOTALS).unionByName(delta_df)
        return _store(transaction, totals_df.groupBy(*_GRAIN).agg(*totals_sum_exprs()))


def current_totals(snapshot: Snapshot) -> DataFrame | None:
    """Return the stored `WEEKLY_TOTALS` if they cover exactly the current results, else None."""
    bookmark = snapshot.bookmarks.get(WEEKLY_SUMMARY.name)
    if bookmark and bookmark == results_bookmark(snapshot) | {"processed_before": None}:
        return snapshot.read(WEEKLY_TOTALS)
    return None


def summarize(totals_df: DataFrame) -> DataFrame:
    """Compute metrics per week and source, plus an all-sources rollup with a null source."""
    return (
        totals_df.withColumn("source", F.explode(F.array("source", F.lit(None))))
        .groupBy(*_GRAIN)
        .agg(*totals_sum_exprs())
        .groupBy("week_start", "source")
        .agg(
            *totals_sum_exprs(),
            most_common_label("topic_label", "total_feedback").alias("top_topic"),
            F.max("total_feedback").alias("top_topic_count"),
        )
        .select(
            "week_start",
            "source",
            *COUNT_COLUMNS,
            *sentiment_rates(),
            "top_topic",
            "top_topic_count",
        )
    )


def _compute_totals(transaction: Transaction, results_df: DataFrame) -> DataFrame:
    return sentiment_totals(
        filter_dated(join_feedback_results(transaction.read(RAW_FEEDBACK), results_df)),
        *_GRAIN,
    )


def _store(
    transaction: Transaction,
    totals_df: DataFrame,
    processed_before: datetime | None = None,
) -> DataFrame:
    cutoff = {"processed_before": processed_before and processed_before.isoformat()}
    transaction.bookmarks[WEEKLY_SUMMARY.name] = results_bookmark(transaction) | cutoff
    metrics_df = summarize(transaction.replace(WEEKLY_TOTALS, totals_df).rows)
    merged_df = _with_existing_ids(transaction.read(WEEKLY_SUMMARY), metrics_df)
    with_ids_df = transaction.with_new_ids(WEEKLY_SUMMARY, merged_df)
    summary_df = transaction.replace(
        WEEKLY_SUMMARY, with_ids_df, keep=["row_change"]
    ).rows
    if duplicate := find_duplicate_keys(summary_df, WEEKLY_SUMMARY.unique).first():
        raise ValueError(f"the weekly summary has a week and source twice: {duplicate}")
    return summary_df


def _with_existing_ids(existing_df: DataFrame, metrics_df: DataFrame) -> DataFrame:
    """Attach the existing summary_id, if any, to the new metrics for each week and source."""
    keys_match = (
        metrics_df.week_start == existing_df.week_start
    ) & metrics_df.source.eqNullSafe(existing_df.source)
    is_unchanged = F.struct(
        *(metrics_df[name] for name in metrics_df.columns)
    ).eqNullSafe(F.struct(*(existing_df[name] for name in metrics_df.columns)))
    row_change = F.when(existing_df.summary_id.isNull(), "inserted").when(
        is_unchanged, "unchanged"
    )
    computed_at = F.when(is_unchanged, existing_df.computed_at).otherwise(
        F.current_timestamp()
    )
    return metrics_df.join(existing_df, keys_match, "left").select(
        existing_df.summary_id,
        metrics_df["*"],
        computed_at.alias("computed_at"),
        row_change.otherwise("updated").alias("row_change"),
    )
