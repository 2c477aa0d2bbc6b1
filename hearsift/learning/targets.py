"""Prediction targets from stored results, and conversion of class probabilities to predictions."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import round_to_decimal
from hearsift.vocabulary import SENTIMENTS, TOPICS


@dataclass(frozen=True)
class Label:
    """A categorical target, evaluated by accuracy. Values outside `choices` count as unlabeled."""

    column: str
    choices: tuple[str, ...]
    measure = "accuracy"

    def stored(self) -> Column:
        return F.when(F.col(self.column).isin(*self.choices), F.col(self.column))

    def category_and_value(self) -> tuple[Column, Column]:
        return F.col("stored"), F.min("stored")

    def predicted(self, class_values: list[Any]) -> Column:
        argmax = F.array_position("probabilities", F.array_max("probabilities"))
        return F.element_at(F.lit(class_values), argmax.cast("int"))

    def quality(self) -> Column:
        return F.expr("avg(int(predicted = stored))")


@dataclass(frozen=True)
class Score:
    """A continuous target in [-1, 1], evaluated by root mean squared error.

    Scores are binned into `bands` equal-width classes for training. The prediction is the
    probability-weighted average of the per-bin mean scores, so it is continuous and stays in range.
    """

    column: str
    bands: int = 5
    measure = "root mean squared error"

    def stored(self) -> Column:
        return F.col(self.column)

    def category_and_value(self) -> tuple[Column, Column]:
        band = F.expr(f"least(width_bucket(stored, -1, 1, {self.bands}), {self.bands})")
        return band, F.avg("stored").cast("double")

    def predicted(self, class_values: list[Any]) -> Column:
        expected = sum(
            F.col("probabilities")[i] * value for i, value in enumerate(class_values)
        )
        return round_to_decimal(expected, places=3, digits=1)

    def quality(self) -> Column:
        return F.expr("sqrt(avg(pow(predicted - stored, 2)))")


Target = Label | Score

SENTIMENT = Label("sentiment", SENTIMENTS)
TOPIC = Label("topic_label", TOPICS)
SENTIMENT_SCORE = Score("sentiment_score")
TARGETS = (SENTIMENT, SENTIMENT_SCORE, TOPIC)
