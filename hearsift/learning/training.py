"""Train a model on older feedback, save it, and evaluate it on the holdout set."""

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import round_to_decimal
from hearsift.learning.classifier import TextClassifier, with_features
from hearsift.learning.targets import TARGETS, Target
from hearsift.operators.execution import cached, checkpoint_eagerly
from hearsift.plans.common import latest_results

log = logging.getLogger(__name__)

# Target input size per task. Featurized examples take two to three times as much space.
EXAMPLE_BYTES_PER_TASK = 32 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 40


@dataclass(frozen=True)
class HoldoutEvaluation:
    """Evaluation results for a saved model on feedback excluded from training.

    `predictions` has each holdout row's feedback_id, `stored` label (or null), `predicted` label
    and `confidence`. `quality` is the target's evaluation metric over the labeled rows.
    """

    predictions: DataFrame
    quality: float | None


def join_latest_labels(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join each feedback item's text and ingestion time to the labels of its latest result.

    Cached partitions are always read in full, so the partition count is derived from the measured
    text size: a longer history produces more partitions rather than larger ones.
    """
    texts = feedback.select("feedback_id", "raw_text", "ingested_at")
    labels = latest_results(results).select(
        "feedback_id", *(target.column for target in TARGETS)
    )
    num_partitions = _estimate_num_partitions(texts)
    texts, labels = (
        df.repartition(num_partitions, "feedback_id") for df in (texts, labels)
    )
    return texts.join(labels, "feedback_id", "left")


def _estimate_num_partitions(texts: DataFrame) -> int:
    total_bytes = (
        texts.agg(F.sum(F.octet_length("raw_text") + _ROW_OVERHEAD_BYTES)).first()[0]
        or 0
    )
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, math.ceil(total_bytes / EXAMPLE_BYTES_PER_TASK))


def train(examples: DataFrame, target: Target, folder: str) -> None:
    """Train a classifier on the `features` of rows labeled for `target` and save it in `folder`."""
    labeled = examples.withColumn("stored", target.stored()).where("stored IS NOT NULL")
    classifier = TextClassifier.train(labeled, *target.category_and_value())
    classifier.save(examples.sparkSession, f"{folder}/{target.column}")


def load(spark: SparkSession, target: Target, folder: str) -> TextClassifier:
    return TextClassifier.load(spark, f"{folder}/{target.column}")


def train_and_evaluate(
    feedback: DataFrame,
    results: DataFrame,
    target: Target,
    ingested_before: datetime,
    folder: str,
) -> HoldoutEvaluation:
    """Train on labeled feedback ingested before the cutoff and predict on all remaining rows.

    Predictions use the model reloaded from `folder`, so the evaluation also verifies that the
    saved model is usable.
    """
    examples = join_latest_labels(feedback, results).select(
        "feedback_id",
        "raw_text",
        target.stored().alias(target.column),
        (target.stored().isNotNull() & (F.col("ingested_at") < ingested_before)).alias(
            "trains"
        ),
    )
    with cached(examples):
        train(with_features(examples.where("trains")), target, folder)
        saved_model = load(feedback.sparkSession, target, folder)
        predictions = checkpoint_eagerly(
            predict(
                with_features(examples.where("NOT trains")), target, saved_model
            ).selectExpr(
                "feedback_id", f"{target.column} AS stored", "predicted", "confidence"
            )
        )
    metric = predictions.agg(target.quality()).first()[0]
    log.info(
        "%s of the %s model on later feedback: %s",
        target.measure,
        target.column,
        metric,
    )
    return HoldoutEvaluation(predictions, metric)


def predict(rows: DataFrame, target: Target, classifier: TextClassifier) -> DataFrame:
    """Add the `predicted` and `confidence` (highest class probability) columns."""
    return classifier.with_probabilities(rows).select(
        *rows.columns,
        target.predicted(classifier.values).alias("predicted"),
        round_to_decimal(F.array_max("probabilities"), places=3, digits=1).alias(
            "confidence"
        ),
    )
