"""Incrementally update report tables. Each matches its batch report after every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from hearsift.functions.dates import week_start
from hearsift.maintenance.compaction import compact
from hearsift.operators.execution import cached, run_in_parallel
from hearsift.operators.joins import IdFilter
from hearsift.plans.common import join_feedback_results
from hearsift.plans.trends import (
    TOTALS_FIELDS,
    sentiment_rates,
    sentiment_totals,
    totals_sum_exprs,
    topic_week_counts,
    week_over_week,
)
from hearsift.plans.views import keyword_counts
from hearsift.schema import Field, Table
from hearsift.streaming.batches import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    apply_exactly_once,
)
from hearsift.streaming.upserts import KeyedTable
from hearsift.tables import BIGINT, DATE, RAW_FEEDBACK, STRING
from hearsift.warehouse import Transaction, Warehouse


def _sum_frequencies(counts: DataFrame) -> DataFrame:
    keys = ("keyword", "sentiment", "topic_label")
    return counts.groupBy(*keys).agg(F.sum("frequency").alias("frequency"))


KEYWORD_COUNTS = KeyedTable(
    Table(
        "keyword_counts",
        (
            Field("keyword", STRING),
            Field("sentiment", STRING),
            Field("topic_label", STRING),
            Field("frequency", BIGINT),
        ),
        order=("keyword",),
    ),
    _sum_frequencies,
)

TOPIC_CHANGES = Table(
    "topic_changes",
    (
        Field("week_start", DATE),
        Field("topic_label", STRING),
        Field("current_count", BIGINT),
        Field("previous_count", BIGINT),
        Field("pct_change", DecimalType(18, 2)),
        Field("severity", STRING),
    ),
)

# The weekly trend, including the sum and count used to compute the mean.
WEEKLY_TREND = Table(
    "weekly_trend",
    (
        Field("week_start", DATE),
        Field("source", STRING),
        *TOTALS_FIELDS,
        Field("positive_pct", DecimalType(5, 2)),
        Field("negative_pct", DecimalType(5, 2)),
        Field("avg_sentiment_score", DecimalType(5, 3)),
    ),
)

# Join state: the week and source of all feedback so far, since results can arrive arbitrarily late.
_FEEDBACK_WEEKS = Table(
    "weekly_trend_feedback",
    (Field("feedback_id", BIGINT), Field("week_start", DATE), Field("source", STRING)),
    order=("feedback_id",),
)
_BATCHES_PER_COMPACTION = 100
_BATCH_COUNT_KEY = "weekly_trend_batches"

# Join state: out-of-order results, buffered until the matching feedback arrives.
_UNMATCHED_RESULTS = Table(
    "weekly_trend_early_results",
    (
        Field("feedback_id", BIGINT),
        Field("sentiment", STRING),
        Field("sentiment_score", DecimalType(4, 3)),
    ),
)


def track_keyword_counts(
    warehouse: Warehouse, results: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Aggregate keyword frequencies from a stream of results into `KEYWORD_COUNTS`."""

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        KEYWORD_COUNTS.upsert(transaction, keyword_counts(batch))

    input_df = results.select("extracted_keywords", "sentiment", "topic_label")
    return apply_exactly_once(
        input_df, warehouse, "keyword_counts", process_batch, trigger
    )


def track_topic_changes(
    warehouse: Warehouse, results: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Join a stream of results to stored feedback and aggregate the counts into `TOPIC_CHANGES`.

    The table is small, so week-over-week changes are recomputed on every micro-batch. A late
    result therefore corrects both its own week and the following one.
    """
    keys = ("week_start", "topic_label")

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        feedback = IdFilter.of(batch).narrow(transaction.read_stored(RAW_FEEDBACK))
        counts = (
            topic_week_counts(join_feedback_results(feedback, batch))
            .union(transaction.read(TOPIC_CHANGES).select(*keys, "current_count"))
            .groupBy(*keys)
            .agg(F.sum("current_count").alias("current_count"))
        )
        transaction.replace(TOPIC_CHANGES, week_over_week(counts))

    input_df = results.select("processed_id", "feedback_id", "topic_label")
    return apply_exactly_once(
        input_df, warehouse, "topic_changes", process_batch, trigger
    )


def track_weekly_trend(
    warehouse: Warehouse,
    feedback: DataFrame,
    results: DataFrame,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Update `WEEKLY_TREND` from separate feedback and result streams, in any arrival order."""
    feedback_weeks_df = feedback.withColumn("week_start", week_start("feedback_date"))
    events = feedback_weeks_df.select(
        *_FEEDBACK_WEEKS.columns, F.lit(False).alias("is_result")
    ).unionByName(
        results.select(*_UNMATCHED_RESULTS.columns, F.lit(True).alias("is_result")),
        allowMissingColumns=True,
    )
    return apply_exactly_once(events, warehouse, "weekly_trend", _add_to_trend, trigger)


def _add_to_trend(transaction: Transaction, batch: DataFrame) -> None:
    batch_count = transaction.bookmarks[_BATCH_COUNT_KEY] = (
        transaction.bookmarks.get(_BATCH_COUNT_KEY, 0) + 1
    )
    if batch_count % _BATCHES_PER_COMPACTION == 0:
        compact(transaction, _FEEDBACK_WEEKS)
    with cached(batch) as events:
        transaction.append(_FEEDBACK_WEEKS, events.where("NOT is_result"))
        pending_df = transaction.read(_UNMATCHED_RESULTS).union(
            events.where("is_result").select(_UNMATCHED_RESULTS.columns)
        )
        feedback_weeks_df = IdFilter.of(pending_df).narrow(
            transaction.read(_FEEDBACK_WEEKS)
        )
        with cached(
            pending_df.join(feedback_weeks_df, "feedback_id", "left")
        ) as joined_df:
            batch_totals_df = sentiment_totals(
                joined_df.where("week_start IS NOT NULL"), "week_start", "source"
            )
            trend_df = (
                batch_totals_df.union(
                    transaction.read(WEEKLY_TREND).select(batch_totals_df.columns)
                )
                .groupBy("week_start", "source")
                .agg(*totals_sum_exprs())
                .select("*", *sentiment_rates())
            )
            run_in_parallel(
                transaction.spark,
                lambda: transaction.replace(WEEKLY_TREND, trend_df),
                lambda: transaction.replace(
                    _UNMATCHED_RESULTS, joined_df.where("source IS NULL")
                ),
            )
