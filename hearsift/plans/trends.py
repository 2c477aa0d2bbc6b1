"""Weekly sentiment metrics and topic spikes.

Both are derived from additive totals, so the views, snapshot tables and streams share one
definition, and the snapshot tables and streams can aggregate incrementally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from hearsift.functions.arithmetic import (
    exact_sum,
    label_by_threshold,
    mean_from_totals,
    percent_change,
    percentage,
)
from hearsift.plans.common import filter_dated, sentiment_count, weekly_window
from hearsift.schema import Field
from hearsift.tables import BIGINT
from hearsift.vocabulary import SENTIMENTS

# Minimum week-over-week increase in a topic's result count for each severity.
SEVERITY_THRESHOLDS = ((50, "critical"), (20, "warning"))

COUNT_COLUMNS = ("total_feedback", "positive_count", "neutral_count", "negative_count")
TOTALS_FIELDS = (
    *(Field(name, BIGINT) for name in COUNT_COLUMNS),
    Field("score_sum", DecimalType(18, 3)),
    Field("score_count", BIGINT),
)


def sentiment_totals(pairs: DataFrame, *group_keys: str) -> DataFrame:
    """Aggregate feedback-result pairs into `TOTALS_FIELDS` by `group_keys`."""
    return pairs.groupBy(*group_keys).agg(
        F.count("*").alias("total_feedback"),
        *map(sentiment_count, SENTIMENTS),
        exact_sum("sentiment_score").alias("score_sum"),
        F.count("sentiment_score").alias("score_count"),
    )


def totals_sum_exprs() -> list[Column]:
    """Return a sum expression for each column in `TOTALS_FIELDS`."""
    return [F.expr(f"sum({field.name}) AS {field.name}") for field in TOTALS_FIELDS]


def sentiment_rates() -> list[Column]:
    """Return expressions that derive sentiment percentages and mean score from `TOTALS_FIELDS`."""
    return [
        percentage("positive_count", "total_feedback").alias("positive_pct"),
        percentage("negative_count", "total_feedback").alias("negative_pct"),
        mean_from_totals("score_sum", "score_count").alias("avg_sentiment_score"),
    ]


def topic_week_counts(pairs: DataFrame) -> DataFrame:
    """Count dated feedback-result pairs per week and topic as `current_count`."""
    return (
        filter_dated(pairs)
        .groupBy("week_start", "topic_label")
        .agg(F.count("*").alias("current_count"))
    )


def week_over_week(counts: DataFrame) -> DataFrame:
    """Compare each row of `topic_week_counts` with the topic's previous week with data.

    In a topic's first week the previous count is 0 and the percentage change is null.
    """
    previous_count = F.lag("current_count", default=0).over(
        weekly_window("topic_label")
    )
    delta = F.col("current_count") - F.col("previous_count")
    return counts.withColumn("previous_count", previous_count).select(
        "week_start",
        "topic_label",
        "current_count",
        "previous_count",
        percent_change("current_count", "previous_count").alias("pct_change"),
        label_by_threshold(delta, SEVERITY_THRESHOLDS, otherwise="info").alias(
            "severity"
        ),
    )
