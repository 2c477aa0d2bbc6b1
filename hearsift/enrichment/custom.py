"""Wrap any Python function as an enrichment model."""

import json
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.enrichment.model import RESPONSE_COLUMNS
from hearsift.operators.execution import checkpoint_eagerly

# Use wide decimals so that out-of-range values reach validation unchanged.
_RESPONSE_SCHEMA = """
    sentiment string, sentiment_score decimal(38,24), topic_label string,
    topic_confidence decimal(38,24), extracted_keywords array<string>, summary_sentence string,
    malformed string
"""


@dataclass(frozen=True)
class FunctionModel:
    """A model that calls `function` on the executors, once per text.

    The function returns a mapping keyed by `RESPONSE_COLUMNS`. An exception fails only that row,
    except `PermissionError` (e.g. a missing or rejected API key), which affects all rows and aborts
    the run. For I/O-bound functions, `threads` sets the concurrent calls per task and `partitions`
    sets the number of tasks; together they limit the load on a remote service.
    """

    name: str
    function: Callable[[str], Mapping[str, Any]]
    threads: int = 1
    partitions: int | None = None

    def answer(self, feedback: DataFrame) -> DataFrame:
        texts = feedback.select("feedback_id", "raw_text")
        if self.partitions:
            texts = texts.repartition(self.partitions, "feedback_id")
        raw_responses = texts.mapInArrow(
            _make_batch_inference_fn(self.function, self.threads),
            "feedback_id bigint, reply string, error_message string",
        )
        parsed = F.from_json(
            "reply", _RESPONSE_SCHEMA, {"columnNameOfCorruptRecord": "malformed"}
        )
        responses = raw_responses.withColumn("answer", parsed).selectExpr(
            "feedback_id",
            *(f"answer.{column}" for column in RESPONSE_COLUMNS),
            "coalesce(error_message, 'malformed answer: ' || answer.malformed) AS error_message",
        )
        # Calls may be expensive and non-deterministic, so checkpoint to avoid recomputation.
        return checkpoint_eagerly(responses)


def _make_batch_inference_fn(
    function: Callable[[str], Mapping[str, Any]], threads: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a `mapInArrow` function that maps each text to a JSON response or an error message."""

    def to_serializable(value: Any) -> Any:
        return value.tolist() if hasattr(value, "tolist") else float(value)

    def predict(text: str) -> tuple[str | None, str | None]:
        try:
            return (
                json.dumps(
                    dict(function(text)), default=to_serializable, allow_nan=False
                ),
                None,
            )
        except PermissionError:
            raise
        except Exception as error:
            return None, repr(error)

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(threads) as pool:
            map_fn = pool.map if threads > 1 else map
            for batch in batches:
                results = list(map_fn(predict, batch["raw_text"].to_pylist()))
                yield pa.record_batch(
                    {
                        "feedback_id": batch["feedback_id"],
                        "reply": pa.array(
                            [response for response, _ in results], pa.string()
                        ),
                        "error_message": pa.array(
                            [error for _, error in results], pa.string()
                        ),
                    }
                )

    return predict_batches
