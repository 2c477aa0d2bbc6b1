"""Standard analyst reports on customer sentiment by topic, channel and time period."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import (
    label_by_threshold,
    mean,
    percentage,
    round_to_decimal,
)
from hearsift.functions.dates import day_name, day_number
from hearsift.plans.common import (
    MIN_COMPLAINT_KEYWORD_LENGTH,
    filter_dated,
    explode_keywords,
    filter_negative,
    sentiment_count,
    moving_average,
    weekly_window,
)

# Minimum week-over-week increase in negative share, in percentage points, for each status.
STATUS_THRESHOLDS = ((15, "🚨 SPIKE"), (5, "⚠️  WATCH"))
STATUS_NORMAL = "✅ NORMAL"


def sentiment_breakdown(results: DataFrame) -> DataFrame:
    """Compute each sentiment's share of all results, largest first."""
    grand_total = F.sum("total").over(Window.partitionBy())
    return (
        results.groupBy("sentiment")
        .agg(F.count("*").alias("total"))
        .withColumn("pct", percentage("total", grand_total))
        .orderBy(F.desc("total"), "sentiment")
    )


def top_negative_topics(results: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the topics with the most negative results."""
    return (
        filter_negative(results)
        .groupBy("topic_label")
        .agg(
            F.count("*").alias("negative_count"),
            mean("sentiment_score").alias("avg_sentiment_score"),
            mean("topic_confidence").alias("avg_confidence"),
        )
        .orderBy(F.desc("negative_count"), "topic_label")
        .limit(top_n)
    )


def weekly_negative_spikes(pairs: DataFrame) -> DataFrame:
    """Compute the week-over-week change in negative share and its status, newest first.

    The first week reports a delta of zero, but its status is computed against a zero baseline.
    Undated feedback is treated as an extra week after the latest.
    """
    current_pct = F.col("neg_pct")
    previous_pct = F.col("prev_neg_pct")
    return (
        pairs.groupBy("week_start")
        .agg(F.count("*").alias("total"), sentiment_count("negative"))
        .select(
            "week_start",
            "total",
            percentage("negative_count", "total").alias("neg_pct"),
        )
        .withColumn("prev_neg_pct", F.lag(current_pct).over(weekly_window()))
        .withColumns(
            {
                "delta_pct": round_to_decimal(
                    F.zeroifnull(current_pct - previous_pct), places=2, digits=3
                ),
                "status": label_by_threshold(
                    current_pct - F.zeroifnull(previous_pct),
                    STATUS_THRESHOLDS,
                    STATUS_NORMAL,
                ),
            }
        )
        .orderBy(F.desc_nulls_first("week_start"))
    )


def source_comparison(pairs: DataFrame) -> DataFrame:
    """Rank channels by their share of negative feedback."""
    total = F.count("*")
    negative_count = F.count_if(F.col("sentiment") == "negative")
    return (
        pairs.groupBy("source")
        .agg(
            total.alias("total"),
            negative_count.alias("negative"),
            percentage(negative_count, total).alias("negative_pct"),
            mean("sentiment_score").alias("avg_score"),
        )
        .orderBy(F.desc("negative_pct"), "source")
    )


def rolling_sentiment(pairs: DataFrame) -> DataFrame:
    """Compute the weekly mean score and its four-week moving average, newest first."""
    return (
        pairs.groupBy("week_start")
        .agg(mean("sentiment_score").alias("avg_score"))
        .withColumn("rolling_4wk_avg", moving_average("avg_score"))
        .orderBy(F.desc_nulls_first("week_start"))
    )


def negative_keywords_this_month(
    pairs: DataFrame, today: date, top_n: int = 30
) -> DataFrame:
    """Return the top keywords in negative feedback dated on or after the first of this month."""
    recent = pairs.where(F.col("feedback_date") >= today.replace(day=1))
    return (
        explode_keywords(filter_negative(recent), MIN_COMPLAINT_KEYWORD_LENGTH)
        .groupBy("keyword")
        .agg(F.count("*").alias("frequency"))
        .orderBy(F.desc("frequency"), "keyword")
        .limit(top_n)
    )


def volume_by_weekday(pairs: DataFrame) -> DataFrame:
    """Aggregate volume and mean score per day of the week, Sunday first."""
    return (
        filter_dated(pairs)
        .groupBy(day_number("feedback_date").alias("day_num"))
        .agg(
            day_name(F.min("feedback_date")).alias("day_name"),
            F.count("*").alias("total_feedback"),
            mean("sentiment_score").alias("avg_sentiment"),
        )
        .select("day_name", "day_num", "total_feedback", "avg_sentiment")
        .orderBy("day_num")
    )
