"""The model interface used by the enrichment jobs."""

from typing import Protocol

from pyspark.sql import DataFrame

RESPONSE_COLUMNS = (
    "sentiment",
    "sentiment_score",
    "topic_label",
    "topic_confidence",
    "extracted_keywords",
    "summary_sentence",
)


class Model(Protocol):
    """Interface for models that label feedback. `name` is stored with each result."""

    name: str

    def answer(self, feedback: DataFrame) -> DataFrame:
        """Return one response per (feedback_id, raw_text) input row.

        The output has `feedback_id`, the `RESPONSE_COLUMNS` and `error_message`, which is set where
        the model failed. The DataFrame may be evaluated more than once, so it must be deterministic.
        """
