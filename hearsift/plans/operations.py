"""Operational reports: progress, backlog, processing latency and run history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import percentage
from hearsift.functions.dates import (
    microseconds_between,
    month_start,
    utc_day,
    week_start,
)

# The approximate latency quantiles have a relative rank error of at most 1 / 1000.
DELAY_ACCURACY = 1_000
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def processing_progress(feedback: DataFrame) -> DataFrame:
    """Count processed and pending feedback. For an empty table, only the total is non-null."""
    total = F.count("*")
    processed = F.sum(F.col("is_processed").cast("int"))
    return feedback.agg(
        total.alias("total_raw"),
        processed.alias("processed"),
        (total - processed).alias("pending"),
        percentage(processed, total).alias("processing_pct"),
    )


def _first_processed_times(results: DataFrame) -> DataFrame:
    return results.groupBy("feedback_id").agg(
        F.min("processed_at").alias("first_processed_at")
    )


def backlog_by_day(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Count enqueued and dequeued feedback and the running backlog per channel and UTC day.

    An item is enqueued at ingestion and dequeued at its first result, or at ingestion if later.
    """
    queue_intervals = (
        feedback.join(_first_processed_times(results), "feedback_id", "left")
        .groupBy(
            "source",
            utc_day("ingested_at").alias("entered_on"),
            utc_day("first_processed_at").alias("processed_on"),
        )
        .agg(F.count("*").alias("items"))
    )
    queue_events = queue_intervals.selectExpr(
        "source",
        """stack(2,
            entered_on, items, 0L,
            if(processed_on < entered_on, entered_on, processed_on), 0L, items
        ) AS (queue_day, entering, leaving)""",
    )
    cumulative_window = Window.partitionBy("source").orderBy("queue_day")
    return (
        queue_events.where("queue_day IS NOT NULL")
        .groupBy("source", "queue_day")
        .agg(
            F.sum("entering").alias("entered_count"),
            F.sum("leaving").alias("left_count"),
        )
        .withColumn(
            "backlog",
            F.sum(F.expr("entered_count - left_count")).over(cumulative_window),
        )
    )


def processing_delay(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Estimate quantiles of the latency to first result, per channel and ingestion month."""
    delay_seconds = microseconds_between("ingested_at", "first_processed_at") / 1e6
    quantiles = F.percentile_approx(
        delay_seconds, list(DELAY_QUANTILES.values()), DELAY_ACCURACY
    )
    return (
        feedback.join(_first_processed_times(results), "feedback_id")
        .groupBy("source", month_start(utc_day("ingested_at")).alias("month_start"))
        .agg(
            F.count("*").alias("feedback_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )


def run_log_health(runs: DataFrame) -> DataFrame:
    """Aggregate run counts by status, row counts and mean duration per UTC week and trigger."""
    duration = microseconds_between("run_started_at", "run_completed_at")
    return runs.groupBy(
        week_start(utc_day("run_started_at")).alias("week_start"), "triggered_by"
    ).agg(
        F.count("*").alias("run_count"),
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_count")
            for status in ("success", "failed", "running")
        ),
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("rows_ingested", "rows_processed", "rows_failed")
        ),
        (F.avg(duration) / 1e6).alias("avg_seconds"),
    )
