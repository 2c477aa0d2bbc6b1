"""Entry points for the named reports that `hearsift report` runs.

Each function takes a session and a data directory: a warehouse or a directory of Parquet tables.
Most reports on feedback-result pairs also run on a directory of published extracts, without a join.
Date-dependent reports also take the reference date, which defaults to today, and dashboard widgets
take a period and channel filter.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from hearsift.functions.dates import utc_today
from hearsift.operators.execution import repartition_if_small
from hearsift.plans import (
    audits,
    complaints,
    dashboard,
    discovery,
    models,
    operations,
    products,
    routing,
    sentiment,
    themes,
    tickets,
    views,
)
from hearsift.plans.common import filter_dated, join_feedback_results
from hearsift.plans.dashboard import DashboardFilter
from hearsift.tables import (
    BRANCH_FEEDBACK,
    HISTORY_TABLES,
    MODEL_RESPONSES,
    PROCESSED_FEEDBACK,
    RAW_FEEDBACK,
    RUN_LOG,
    STAGED_FEEDBACK,
    TICKET_OUTCOMES,
)
from hearsift.warehouse.data_folders import read_feedback_and_results, read_table

DEFAULT_FILTER = DashboardFilter()


def vw_keyword_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count keywords by sentiment and topic."""
    return views.keyword_frequency(read_table(spark, data_dir, PROCESSED_FEEDBACK))


def sentiment_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the overall share of each sentiment."""
    return sentiment.sentiment_breakdown(
        read_table(spark, data_dir, PROCESSED_FEEDBACK)
    )


def top_negative_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten topics with the most negative results."""
    return sentiment.top_negative_topics(
        read_table(spark, data_dir, PROCESSED_FEEDBACK)
    )


def model_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, confidence and sentiment magnitude per model."""
    return models.model_audit(read_table(spark, data_dir, PROCESSED_FEEDBACK))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairwise agreement between models on the feedback that both processed."""
    return models.model_agreement(read_table(spark, data_dir, PROCESSED_FEEDBACK))


def processing_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count processed and pending feedback."""
    return operations.processing_progress(read_table(spark, data_dir, RAW_FEEDBACK))


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the processing backlog per channel and day."""
    return operations.backlog_by_day(*read_feedback_and_results(spark, data_dir))


def approx_processing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency to first result, per channel and month."""
    return operations.processing_delay(*read_feedback_and_results(spark, data_dir))


def run_log_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs, failures, row counts and duration per week and trigger."""
    return operations.run_log_health(read_table(spark, data_dir, RUN_LOG))


def check_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count key, referential integrity and rule violations in stored feedback, results and runs."""
    table_dfs = {table: read_table(spark, data_dir, table) for table in HISTORY_TABLES}
    return audits.rule_scorecard(table_dfs)


def check_staged_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations in staged feedback."""
    return audits.staged_violations(read_table(spark, data_dir, STAGED_FEEDBACK))


def check_response_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule violations in external model responses."""
    return audits.response_violations(
        read_table(spark, data_dir, MODEL_RESPONSES),
        read_table(spark, data_dir, RAW_FEEDBACK),
    )


def check_duplicate_source_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate source keys in stored feedback."""
    return audits.duplicate_source_keys(read_table(spark, data_dir, RAW_FEEDBACK))


def check_one_result_per_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose result count is inconsistent with their processed flag."""
    return audits.result_count_mismatches(*read_feedback_and_results(spark, data_dir))


def check_topic_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored topic labels that are not in the topic list."""
    return audits.unknown_topics(read_table(spark, data_dir, PROCESSED_FEEDBACK))


def source_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each channel's share for the dashboard's donut chart."""
    return dashboard.source_share(
        dashboard.count_pairs_per_item(*read_feedback_and_results(spark, data_dir))
    )


def approx_negative_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the most frequent negative keywords of all time, with approximate counts."""
    return complaints.approx_frequent_keywords(
        read_table(spark, data_dir, PROCESSED_FEEDBACK)
    )


def keyword_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster negative keywords into themes."""
    return themes.keyword_themes(read_table(spark, data_dir, PROCESSED_FEEDBACK))


def discover_new_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring subjects that the topic list does not cover."""
    feedback, results = read_feedback_and_results(spark, data_dir)
    feedback_with_terms = discovery.with_terms(
        repartition_if_small(feedback, "feedback_id")
    )
    return discovery.topic_candidates(
        discovery.labelled_items(feedback_with_terms, results)
    )


def discover_branch_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring subjects with no matching topic in branch-labelled feedback."""
    items = repartition_if_small(
        read_table(spark, data_dir, BRANCH_FEEDBACK), "item_id"
    )
    return discovery.topic_candidates(discovery.with_terms(items))


def route_ticket_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each support ticket a priority, a team and a position in that team's queue."""
    return routing.route_tickets(*read_feedback_and_results(spark, data_dir))


def routing_vs_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare computed ticket priorities with staff-assigned grades."""
    outcomes = read_table(spark, data_dir, TICKET_OUTCOMES)
    return routing.agreement_with_staff(
        *read_feedback_and_results(spark, data_dir), outcomes
    )


def ticket_resolution_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report open tickets and resolution time in hours, per topic and staff grade."""
    outcomes = read_table(spark, data_dir, TICKET_OUTCOMES)
    return tickets.resolution_times(
        *read_feedback_and_results(spark, data_dir), outcomes
    )
