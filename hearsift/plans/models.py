"""Reports on the models that produced the results."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import mean, percentage
from hearsift.plans.common import latest_results

# The audit uses a stricter confidence threshold than the base table's flag.
AUDIT_CONFIDENCE = Decimal("0.90")

# Inclusive thresholds for classifying a star rating as positive or negative.
MIN_POSITIVE_RATING = 4
MAX_NEGATIVE_RATING = 2


def model_audit(
    results: DataFrame, confidence_threshold: Decimal = AUDIT_CONFIDENCE
) -> DataFrame:
    """Aggregate volume, confidence and sentiment magnitude per model, by descending volume."""
    total = F.count("*")
    high_confidence_count = F.count_if(
        F.col("topic_confidence") >= confidence_threshold
    )
    return (
        results.groupBy("ai_model_used")
        .agg(
            total.alias("total_processed"),
            mean("topic_confidence").alias("avg_topic_confidence"),
            mean(F.abs("sentiment_score")).alias("avg_sentiment_magnitude"),
            high_confidence_count.alias("high_confidence_count"),
            percentage(high_confidence_count, total).alias("high_confidence_pct"),
        )
        .orderBy(F.desc("total_processed"), "ai_model_used")
    )


def model_agreement(results: DataFrame) -> DataFrame:
    """Compute pairwise agreement between models on the feedback that both have processed.

    Results are deduplicated to the latest per item and model, so reprocessing an item does not
    add rows to the comparison.
    """
    predictions = (
        latest_results(
            results.where("ai_model_used IS NOT NULL"), ["feedback_id", "ai_model_used"]
        )
        .groupBy("feedback_id")
        .agg(
            F.collect_list(
                F.struct("ai_model_used", "sentiment", "topic_label", "sentiment_score")
            ).alias("verdicts")
        )
        .where(F.size("verdicts") > 1)
    )
    shared_count = F.count("*")
    return (
        predictions.withColumn("a", F.explode("verdicts"))
        .select("a", F.explode("verdicts").alias("b"))
        .where("a.ai_model_used < b.ai_model_used")
        .groupBy(
            F.expr("a.ai_model_used AS model_a"), F.expr("b.ai_model_used AS model_b")
        )
        .agg(
            shared_count.alias("feedback_count"),
            percentage(
                F.expr("count_if(a.sentiment = b.sentiment)"), shared_count
            ).alias("sentiment_agree_pct"),
            percentage(
                F.expr("count_if(a.topic_label = b.topic_label)"), shared_count
            ).alias("topic_agree_pct"),
            mean(F.expr("abs(a.sentiment_score - b.sentiment_score)")).alias(
                "avg_score_gap"
            ),
        )
    )


def rating_vs_sentiment(pairs: DataFrame) -> DataFrame:
    """Build a confusion matrix of each model's sentiment labels against customer star ratings."""
    rating_class = (
        F.when(F.col("rating") >= MIN_POSITIVE_RATING, "positive")
        .when(F.col("rating") <= MAX_NEGATIVE_RATING, "negative")
        .otherwise("neutral")
    )
    class_total = F.sum("feedback_count").over(
        Window.partitionBy("ai_model_used", "rating_class")
    )
    return (
        pairs.where("rating IS NOT NULL")
        .groupBy("ai_model_used", rating_class.alias("rating_class"), "sentiment")
        .agg(F.count("*").alias("feedback_count"))
        .withColumn("pct_of_class", percentage("feedback_count", class_total))
    )
