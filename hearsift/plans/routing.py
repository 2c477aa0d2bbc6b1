"""Route support tickets to teams in priority order."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import label_by_threshold, percentage
from hearsift.functions.text import lookup
from hearsift.operators.ranking import with_row_numbers
from hearsift.plans.common import latest_results
from hearsift.plans.tickets import latest_outcomes, get_unique_tickets

# Keywords that signal urgency regardless of the model's output.
URGENCY_PATTERN = (
    r"\b(?:urgent(?:ly)?|asap|immediately|outage|fraud|overcharged|charged twice"
    r"|data loss|wipe[sd]|locked out|unsafe|lawyer)\b"
)

# Priority scoring rules, as (reason, points, SQL condition).
PRIORITY_SIGNALS = (
    ("negative", 2, "sentiment = 'negative'"),
    ("strongly negative", 1, "sentiment_score <= -0.6"),
    (
        "money or defect",
        2,
        "sentiment != 'positive' AND team IN ('billing', 'engineering')",
    ),
    ("low rating", 1, "rating <= 2"),
    ("urgent wording", 2, "has_urgent_wording"),
    ("not assessed yet", 2, "sentiment IS NULL"),
)

# Minimum points for each priority above "low".
PRIORITY_THRESHOLDS = ((6, "urgent"), (4, "high"), (2, "normal"))

TEAMS = {
    "Billing Issue": "billing",
    "Bug / Error": "engineering",
    "Performance Issue": "engineering",
    "Shipping / Delivery": "logistics",
    "UI/UX Issue": "product",
    "Feature Request": "product",
    "Feature Praise": "product",
}
DEFAULT_TEAM = "front desk"


def route_tickets(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Return the output of `prioritize_tickets` with each ticket's position in its team's queue.

    Queues are ordered by descending points, then by ingestion time, oldest first.
    """
    order_by = [F.desc("points"), "ingested_at", "feedback_id"]
    scored = prioritize_tickets(feedback, results)
    return with_row_numbers(scored, order_by, "queue_position", within=["team"])


def agreement_with_staff(
    feedback: DataFrame, results: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Count tickets by computed priority and staff grade, excluding ungraded tickets."""
    graded = latest_outcomes(outcomes).where("grade IS NOT NULL")
    priority_total = F.sum("ticket_count").over(Window.partitionBy("priority"))
    return (
        prioritize_tickets(feedback, results)
        .join(graded, "feedback_id")
        .groupBy("priority", "grade")
        .agg(F.count("*").alias("ticket_count"))
        .withColumn("pct_of_priority", percentage("ticket_count", priority_total))
    )


def prioritize_tickets(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Assign each support ticket a team and a priority, with the reasons for that priority.

    Tickets are deduplicated and scored using their latest result.
    """
    has_urgent_wording = (
        F.lower("raw_text").rlike(URGENCY_PATTERN).alias("has_urgent_wording")
    )
    points: Column = sum(
        F.expr(f"if({condition}, {weight}, 0)")
        for _, weight, condition in PRIORITY_SIGNALS
    )
    reasons = F.concat_ws(
        ", ",
        *(F.when(F.expr(condition), name) for name, _, condition in PRIORITY_SIGNALS),
    )
    return (
        get_unique_tickets(feedback, "rating", has_urgent_wording)
        .join(latest_results(results), "feedback_id", "left")
        .withColumn(
            "team", F.coalesce(lookup("topic_label", TEAMS), F.lit(DEFAULT_TEAM))
        )
        .select(
            "feedback_id",
            "source_id",
            "ingested_at",
            "team",
            label_by_threshold(points, PRIORITY_THRESHOLDS, otherwise="low").alias(
                "priority"
            ),
            points.alias("points"),
            reasons.alias("reasons"),
        )
    )
