"""Transformations and column expressions shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import exact_sum, mean_from_totals
from hearsift.functions.dates import week_start
from hearsift.operators.joins import salted_join
from hearsift.operators.ranking import first_per_key

# Minimum keyword lengths for word clouds and complaint lists, respectively.
MIN_KEYWORD_LENGTH = 3
MIN_COMPLAINT_KEYWORD_LENGTH = 4

# Products with fewer pairs have too small a sample to evaluate.
MIN_PRODUCT_REVIEWS = 5

MOVING_AVERAGE_WEEKS = 4


def join_feedback_results(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Join each result to its feedback and add the feedback's `week_start`, which may be null.

    Both sides grow together, so neither gets a broadcast hint. Predicate pushdown and column
    pruning still apply, and items with very many results are salted across tasks.
    """
    joined_df = salted_join(results, feedback, "feedback_id", spread_by="processed_id")
    columns = dict.fromkeys([*feedback.columns, *results.columns])
    return joined_df.select(*columns, week_start("feedback_date").alias("week_start"))


def filter_dated(pairs: DataFrame) -> DataFrame:
    return pairs.where("feedback_date IS NOT NULL")


def filter_negative(df: DataFrame) -> DataFrame:
    return df.where("sentiment = 'negative'")


def latest_results(
    results: DataFrame, keys: Sequence[str] = ("feedback_id",)
) -> DataFrame:
    """Return the latest result for each key, breaking ties by the highest `processed_id`."""
    return first_per_key(
        results, keys, [F.desc("processed_at"), F.desc("processed_id")]
    )


def result_counts(results: DataFrame) -> DataFrame:
    """Count the results of each feedback item that has at least one."""
    return results.groupBy("feedback_id").agg(F.count("*").alias("result_count"))


def sentiment_count(sentiment: str) -> Column:
    """Count a group's rows with the given sentiment, aliased as `<sentiment>_count`."""
    return F.expr(f"count_if(sentiment = '{sentiment}') AS {sentiment}_count")


def explode_keywords(df: DataFrame, min_length: int = MIN_KEYWORD_LENGTH) -> DataFrame:
    """One row per long enough element of extracted_keywords, as `keyword`, exactly as stored."""
    exploded_df = df.withColumn("keyword", F.explode("extracted_keywords"))
    return exploded_df.where(F.length("keyword") >= min_length)


def weekly_window(*partition_cols: str) -> WindowSpec:
    """Return a window ordered by week, nulls last. Expects one row per week in each partition."""
    return Window.partitionBy(*partition_cols).orderBy(F.asc_nulls_last("week_start"))


def moving_average(value_col: str, *partition_cols: str) -> Column:
    """Return the unweighted mean of a weekly metric over the current and three preceding rows."""
    window = weekly_window(*partition_cols).rowsBetween(
        1 - MOVING_AVERAGE_WEEKS, Window.currentRow
    )
    return mean_from_totals(
        exact_sum(value_col).over(window), F.count(value_col).over(window)
    )
