"""The six reporting views that BI tools connect to."""

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import mean
from hearsift.functions.dates import day_number, monday_of, month_start
from hearsift.plans.common import filter_dated, explode_keywords, sentiment_count
from hearsift.plans.trends import (
    COUNT_COLUMNS,
    sentiment_rates,
    sentiment_totals,
    topic_week_counts,
    week_over_week,
)

BASE_VIEW = "vw_feedback_enriched"

# Minimum topic confidence for the base view to flag a result as high confidence.
HIGH_CONFIDENCE = Decimal("0.80")


def feedback_enriched(pairs_df: DataFrame) -> DataFrame:
    """Build the BI base view: all feedback-result pairs with calendar fields and numeric flags."""
    sentiment = F.col("sentiment")
    polarity = (
        F.when(sentiment == "positive", 1)
        .when(sentiment == "neutral", 0)
        .when(sentiment == "negative", -1)
    )
    return pairs_df.select(
        "feedback_id",
        "source",
        "raw_text",
        "rating",
        "author",
        "feedback_date",
        "product_name",
        "ingested_at",
        "sentiment",
        "sentiment_score",
        "topic_label",
        "topic_confidence",
        "extracted_keywords",
        "summary_sentence",
        "processed_at",
        "ai_model_used",
        "week_start",
        month_start("feedback_date").alias("month_start"),
        F.year("feedback_date").alias("feedback_year"),
        F.month("feedback_date").alias("feedback_month"),
        day_number("feedback_date").alias("day_of_week"),
        polarity.alias("sentiment_numeric"),
        (F.col("topic_confidence") >= HIGH_CONFIDENCE)
        .cast("int")
        .alias("is_high_confidence"),
    )


def weekly_sentiment_trend(pairs_df: DataFrame) -> DataFrame:
    """Return sentiment counts, rates and mean score per week and source, latest week first."""
    return (
        sentiment_totals(filter_dated(pairs_df), "week_start", "source")
        .select("week_start", "source", *COUNT_COLUMNS, *sentiment_rates())
        .orderBy(F.desc("week_start"), "source")
    )


def topic_distribution(pairs_df: DataFrame) -> DataFrame:
    """Aggregate volume, confidence and score by topic, sentiment, week and source.

    Rows without a date sort first.
    """
    return (
        pairs_df.groupBy("topic_label", "sentiment", "week_start", "source")
        .agg(
            F.count("*").alias("feedback_count"),
            mean("topic_confidence").alias("avg_confidence"),
            mean("sentiment_score").alias("avg_sentiment_score"),
        )
        .orderBy(F.desc_nulls_first("week_start"), F.desc("feedback_count"))
    )


def topic_spikes(pairs_df: DataFrame, today: date) -> DataFrame:
    """Compare each topic's volume this week with its previous week, largest increase first."""
    week_start = monday_of(today)
    through_week_end_df = pairs_df.where(
        F.col("feedback_date") < week_start + timedelta(weeks=1)
    )
    return (
        week_over_week(topic_week_counts(through_week_end_df))
        .where(F.col("week_start") == week_start)
        .orderBy(F.desc_nulls_last("pct_change"), "topic_label")
    )


def keyword_counts(results_df: DataFrame) -> DataFrame:
    """Count keyword occurrences per sentiment and topic."""
    return (
        explode_keywords(results_df)
        .groupBy("keyword", "sentiment", "topic_label")
        .agg(F.count("*").alias("frequency"))
    )


def keyword_frequency(results_df: DataFrame) -> DataFrame:
    """Return `keyword_counts` sorted by descending frequency, for word clouds."""
    return keyword_counts(results_df).orderBy(F.desc("frequency"), "keyword")


def source_summary(pairs_df: DataFrame) -> DataFrame:
    """Return volume, sentiment and date range per source, highest volume first."""
    return (
        pairs_df.groupBy("source")
        .agg(
            F.count("*").alias("total_feedback"),
            sentiment_count("positive"),
            sentiment_count("negative"),
            mean("sentiment_score").alias("avg_sentiment_score"),
            F.min("feedback_date").alias("earliest_feedback"),
            F.max("feedback_date").alias("latest_feedback"),
        )
        .orderBy(F.desc("total_feedback"), "source")
    )


def summary_views(
    pairs_df: DataFrame, results_df: DataFrame, today: date
) -> dict[str, DataFrame]:
    """Return the five views other than the base view, keyed by published name."""
    return {
        "vw_weekly_sentiment_trend": weekly_sentiment_trend(pairs_df),
        "vw_topic_distribution": topic_distribution(pairs_df),
        "vw_topic_spikes": topic_spikes(pairs_df, today),
        "vw_keyword_frequency": keyword_frequency(results_df),
        "vw_source_summary": source_summary(pairs_df),
    }
