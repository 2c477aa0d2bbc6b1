"""Support ticket deduplication, outcomes and resolution times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.functions.dates import microseconds_between
from hearsift.operators.joins import broadcast_if_small
from hearsift.operators.ranking import first_per_key, with_row_numbers
from hearsift.plans.common import latest_results
from hearsift.vocabulary import STAFF_GRADES

_MICROSECONDS_PER_HOUR = 3_600_000_000


def get_unique_tickets(feedback: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate support tickets, keeping the earliest row's ids, ingested_at and `columns`."""
    tickets = feedback.where("source = 'support_ticket'").select(
        "feedback_id", "source_id", "ingested_at", *columns
    )
    # Treat each row with a null source_id as a distinct ticket, so nulls do not form one hot key.
    keyed = tickets.withColumn(
        "_own", F.when(F.isnull("source_id"), F.col("feedback_id"))
    )
    return first_per_key(
        keyed, ["source_id", "_own"], ["ingested_at", "feedback_id"]
    ).drop("_own")


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """Return the latest outcome per item, with its staff priority as `grade` if it is valid."""
    newest_first = [F.desc("recorded_at"), F.desc("outcome_id")]
    latest = first_per_key(
        outcomes.dropna(subset="feedback_id"), ["feedback_id"], newest_first
    )
    priority = F.col("staff_priority")
    return latest.withColumn("grade", F.when(priority.isin(*STAFF_GRADES), priority))


def resolution_times(
    feedback: DataFrame, results: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Compute open counts and resolution hours per topic and grade for tickets with an outcome.

    A ticket has a duration only if both timestamps are set and resolved_at >= opened_at. The median
    and 90th percentile are exact nearest-rank values, without interpolation. Ranks come from a
    range-partitioned sort, so no group has to fit in a single task.
    """
    duration = microseconds_between("opened_at", "resolved_at")
    ticket_durations = (
        get_unique_tickets(feedback)
        .join(latest_outcomes(outcomes), "feedback_id")
        .join(latest_results(results), "feedback_id", "left")
        .select(
            "feedback_id",
            F.struct("topic_label", "grade").alias("cohort"),
            F.isnull("resolved_at").alias("is_open"),
            F.when(duration >= 0, duration).alias("duration"),
        )
    )
    order_by = [F.asc_nulls_last("duration"), "feedback_id"]
    ranked = with_row_numbers(ticket_durations, order_by, "rank", within=["cohort"])
    cohorts = ranked.groupBy("cohort").agg(
        F.count("*").alias("ticket_count"),
        F.count_if("is_open").alias("open_count"),
        F.count("duration").alias("timed_count"),
        F.sum(F.col("duration").cast("decimal(20,0)")).cast("double").alias("total"),
    )

    def percentile_hours(percent: int) -> Column:
        meets_rank_threshold = 100 * F.col("rank") >= percent * F.col("timed_count")
        return (
            F.min(F.when(meets_rank_threshold, F.col("duration")))
            / _MICROSECONDS_PER_HOUR
        )

    return (
        ranked.join(broadcast_if_small(cohorts), "cohort")
        .groupBy(cohorts.columns)
        .agg(
            percentile_hours(50).alias("median_hours"),
            percentile_hours(90).alias("p90_hours"),
        )
        .select(
            "cohort.*",
            "ticket_count",
            "open_count",
            "timed_count",
            (F.try_divide("total", "timed_count") / _MICROSECONDS_PER_HOUR).alias(
                "mean_hours"
            ),
            "median_hours",
            "p90_hours",
        )
    )
