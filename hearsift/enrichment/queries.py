"""Enrichment queries over a directory of Parquet tables. Jobs that write use a shallow clone."""

from pyspark.sql import DataFrame, SparkSession

from hearsift.enrichment import backlog, reprocessing
from hearsift.enrichment.model import RESPONSE_COLUMNS
from hearsift.enrichment.responses import store_responses
from hearsift.enrichment.word_list import WordListModel
from hearsift.functions.text import first_sentence
from hearsift.operators.execution import repartition_if_small
from hearsift.tables import (
    CUE_TERMS,
    MODEL_RESPONSES,
    PROCESSED_FEEDBACK,
    RAW_FEEDBACK,
    RUN_LOG,
)
from hearsift.warehouse.data_folders import (
    read_feedback_and_results,
    read_table,
    shallow_clone,
)

RESULT_COLUMNS = (*RESPONSE_COLUMNS, "ai_model_used", "processing_version")


def load_word_list_model(spark: SparkSession, data_dir: str) -> WordListModel:
    return WordListModel(read_table(spark, data_dir, CUE_TERMS))


def _predict_with_word_list(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    feedback = repartition_if_small(
        read_table(spark, data_dir, RAW_FEEDBACK), "feedback_id"
    )
    return (
        load_word_list_model(spark, data_dir)
        .answer(feedback)
        .select("feedback_id", *columns)
    )


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sentiment and score for each text, using the word list model."""
    return _predict_with_word_list(spark, data_dir, "sentiment", "sentiment_score")


def classify_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic and confidence for each text, using the word list model."""
    return _predict_with_word_list(spark, data_dir, "topic_label", "topic_confidence")


def extract_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent words in each text, excluding stop words."""
    return _predict_with_word_list(spark, data_dir, "extracted_keywords")


def summarize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sentence of each text as its summary."""
    feedback = read_table(spark, data_dir, RAW_FEEDBACK)
    return feedback.select(
        "feedback_id", first_sentence("raw_text").alias("summary_sentence")
    )


def pending_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue of pending feedback, numbered oldest first."""
    return backlog.build_work_queue(*read_feedback_and_results(spark, data_dir))


def enrich_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich all pending feedback with the word list model and return the new results."""
    warehouse = shallow_clone(
        spark, data_dir, RAW_FEEDBACK, PROCESSED_FEEDBACK, RUN_LOG
    )
    enrichment = backlog.enrich_backlog(
        warehouse, load_word_list_model(spark, data_dir)
    )
    return enrichment.stored.rows.select("feedback_id", "processed_id", *RESULT_COLUMNS)


def store_model_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid responses from an external model and return the new results."""
    warehouse = shallow_clone(
        spark, data_dir, RAW_FEEDBACK, PROCESSED_FEEDBACK, RUN_LOG
    )
    stored = store_responses(warehouse, read_table(spark, data_dir, MODEL_RESPONSES))
    return stored.select("feedback_id", "response_id", "processed_id", *RESULT_COLUMNS)


def reprocess_outdated(
    spark: SparkSession, data_dir: str, version: str = "v2.0"
) -> DataFrame:
    """Reprocess results to `version` with the word list model and return each item's result."""
    warehouse = shallow_clone(spark, data_dir, RAW_FEEDBACK, PROCESSED_FEEDBACK)
    results = reprocessing.reprocess_outdated(
        warehouse, load_word_list_model(spark, data_dir), version
    )
    return results.join(
        warehouse.read(RAW_FEEDBACK), "feedback_id", "left_semi"
    ).select(
        "feedback_id",
        "reprocessed",
        "sentiment",
        "sentiment_score",
        "topic_label",
        "topic_confidence",
        "processing_version",
    )
