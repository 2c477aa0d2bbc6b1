"""Data quality reports that list violations without modifying any data."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.operators.rules import (
    audit_table,
    declared_rules,
    explode_violations,
    find_duplicate_keys,
    with_violations,
)
from hearsift.plans.common import result_counts
from hearsift.schema import Table
from hearsift.sources.parquet import create_local_df
from hearsift.tables import NEW_RESULTS, RAW_FEEDBACK
from hearsift.vocabulary import TOPICS


def rule_scorecard(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the violations of every rule the given tables declare, including rules with none."""
    dfs_by_name = {table.name: df for table, df in dfs_by_table.items()}
    violations = reduce(
        DataFrame.union, (audit_table(table, dfs_by_name) for table in dfs_by_table)
    )
    rule_schema = violations.drop("row_id").schema
    rule_records = [
        dict(zip(rule_schema.names, (table.name, *rule)))
        for table in dfs_by_table
        for rule in declared_rules(table)
    ]
    return (
        violations.withColumn("is_broken", F.lit(True))
        .unionByName(
            create_local_df(violations.sparkSession, rule_records, rule_schema),
            allowMissingColumns=True,
        )
        .groupBy(rule_schema.names)
        .agg(F.count("is_broken").alias("violation_count"))
    )


def staged_violations(staged_df: DataFrame) -> DataFrame:
    """Validate staged rows against the feedback table's rules and return the violations."""
    return explode_violations(with_violations(staged_df, RAW_FEEDBACK), "stage_id")


def response_violations(responses: DataFrame, feedback: DataFrame) -> DataFrame:
    """Return the distinct violations of the `NEW_RESULTS` rules for each model response."""
    validated_df = with_violations(
        responses, NEW_RESULTS, {RAW_FEEDBACK.name: feedback}
    )
    return explode_violations(validated_df, "response_id").distinct()


def duplicate_source_keys(feedback: DataFrame) -> DataFrame:
    """Return duplicate (source, source_id) keys with the number of distinct texts for each."""
    # Compare SHA-256 digests to avoid shuffling the full text.
    digest = F.unhex(F.sha2("raw_text", 256))
    return find_duplicate_keys(
        feedback.where("source_id IS NOT NULL"),
        ["source", "source_id"],
        F.count_distinct(digest).alias("distinct_texts"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def result_count_mismatches(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Return the feedback IDs that have an unexpected result count or orphaned results.

    A processed item should have exactly one result, and a pending item should have none.
    """
    checks = {
        "several_results": "result_count > 1",
        "flag_without_result": "is_processed AND result_count = 0",
        "result_without_flag": "NOT is_processed AND result_count > 0",
        "no_feedback": "is_processed IS NULL",
    }
    failed_checks = F.array(
        *(F.when(F.expr(condition), name) for name, condition in checks.items())
    )
    return (
        feedback.join(result_counts(results), "feedback_id", "full")
        .withColumn("result_count", F.zeroifnull("result_count"))
        .select(
            "feedback_id", F.explode(failed_checks).alias("problem"), "result_count"
        )
        .where("problem IS NOT NULL")
    )


def unknown_topics(results: DataFrame) -> DataFrame:
    """Summarize stored topic labels that are not in `TOPICS`, by label and model."""
    return (
        results.where(~F.col("topic_label").isin(*TOPICS))
        .groupBy("topic_label", "ai_model_used")
        .agg(
            F.count("*").alias("result_count"),
            F.min("processed_at").alias("first_seen"),
            F.max("processed_at").alias("last_seen"),
        )
    )
