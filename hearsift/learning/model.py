"""Enrich feedback with saved classifiers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearsift.enrichment.word_list import WordListModel
from hearsift.learning.classifier import with_features
from hearsift.learning.targets import TARGETS, TOPIC
from hearsift.learning.training import join_latest_labels, load, predict, train
from hearsift.operators.execution import cached, run_in_parallel


def train_all(feedback: DataFrame, results: DataFrame, model_dir: str) -> None:
    """Train one classifier per target on all stored results and save them to `model_dir`."""
    with cached(with_features(join_latest_labels(feedback, results))) as examples:
        training_tasks = [
            partial(train, examples, target, model_dir) for target in TARGETS
        ]
        run_in_parallel(feedback.sparkSession, *training_tasks)


class LearnedModel:
    """An enrichment model backed by the three classifiers saved in `model_dir`.

    Keywords and the summary are extracted from the text by the `word_list` model.
    """

    def __init__(
        self,
        spark: SparkSession,
        model_dir: str,
        word_list: WordListModel,
        name: str = "learned-1",
    ):
        self.name = name
        self._word_list = word_list
        self._classifiers = {
            target: load(spark, target, model_dir) for target in TARGETS
        }

    def answer(self, feedback: DataFrame) -> DataFrame:
        responses = with_features(self._word_list.answer(feedback, with_text=True))
        for target, classifier in self._classifiers.items():
            responses = predict(responses.drop(target.column), target, classifier)
            if target is TOPIC:
                responses = responses.withColumn(
                    "topic_confidence", responses.confidence
                )
            responses = responses.withColumnRenamed("predicted", target.column).drop(
                "confidence"
            )
        return responses.drop("features")
