"""Train models on a data folder of Parquet tables and save them to the shared scratch folder.

The train/test cutoff defaults to the start of last month.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from hearsift.enrichment.backlog import enrich_backlog
from hearsift.enrichment.queries import RESULT_COLUMNS, load_word_list_model
from hearsift.functions.dates import utc_midnight, utc_today
from hearsift.learning.model import LearnedModel, train_all
from hearsift.learning.targets import SENTIMENT, SENTIMENT_SCORE, TOPIC, Target
from hearsift.learning.training import train_and_evaluate
from hearsift.operators.execution import new_scratch_path, repartition_if_small
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse.data_folders import read_feedback_and_results, shallow_clone


def _start_of_last_month() -> datetime:
    return utc_midnight((utc_today().replace(day=1) - timedelta(days=1)).replace(day=1))


def _get_holdout_predictions(
    spark: SparkSession, data_dir: str, target: Target, cutoff: datetime | None
) -> DataFrame:
    cutoff = cutoff or _start_of_last_month()
    feedback, results = read_feedback_and_results(spark, data_dir)
    model_dir = new_scratch_path(spark, "models")
    evaluation = train_and_evaluate(
        repartition_if_small(feedback, "feedback_id"),
        results,
        target,
        cutoff,
        model_dir,
    )
    return evaluation.predictions


def learn_sentiment(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Train on feedback before `cutoff` and predict the sentiment of all other feedback."""
    return _get_holdout_predictions(spark, data_dir, SENTIMENT, cutoff).selectExpr(
        "feedback_id", "stored AS stored_sentiment", "predicted AS predicted_sentiment"
    )


def learn_topic(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Train on feedback before `cutoff` and predict the topic of all other feedback."""
    return _get_holdout_predictions(spark, data_dir, TOPIC, cutoff).toDF(
        "feedback_id", "stored_topic", "predicted_topic", "topic_confidence"
    )


def learn_sentiment_score(
    spark: SparkSession, data_dir: str, cutoff: datetime | None = None
) -> DataFrame:
    """Train on feedback before `cutoff` and predict the sentiment score of all other feedback."""
    return _get_holdout_predictions(
        spark, data_dir, SENTIMENT_SCORE, cutoff
    ).selectExpr(
        "feedback_id", "stored AS stored_score", "predicted AS predicted_score"
    )


def enrich_with_learned_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on all stored results, enrich the backlog, and return the new results."""
    feedback, results = read_feedback_and_results(spark, data_dir)
    model_dir = new_scratch_path(spark, "models")
    train_all(repartition_if_small(feedback, "feedback_id"), results, model_dir)
    warehouse = shallow_clone(spark, data_dir, RAW_FEEDBACK, PROCESSED_FEEDBACK)
    model = LearnedModel(spark, model_dir, load_word_list_model(spark, data_dir))
    return enrich_backlog(warehouse, model).stored.rows.select(
        "feedback_id", *RESULT_COLUMNS
    )
