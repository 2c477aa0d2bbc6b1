"""Tests for trained models, evaluated on held-out feedback."""

from collections import Counter
from statistics import fmean, pstdev

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from hearsift.enrichment.backlog import enrich_backlog
from hearsift.learning import queries, training
from hearsift.learning.classifier import SMOOTHING, TextClassifier, with_features
from hearsift.learning.targets import SENTIMENT
from hearsift.learning.training import train_and_evaluate
from hearsift.tables import CUE_TERMS, PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.vocabulary import TOPICS
from hearsift.warehouse.data_folders import table_path
from tests.comparison import assert_matches_sql
from tests.rows import (
    hours_after_noon,
    cue_terms,
    make_df,
    feedback_row,
    result,
    sorted_values,
    values,
)


def labelled_predictions(predictions_df) -> list[tuple]:
    rows = predictions_df.collect()
    assert all(None not in row[2:] for row in rows)
    return [row[1:] for row in rows if row[1] is not None]


def accuracy_gain_over_majority_baseline(rows: list[tuple]) -> float:
    majority_count = Counter(row[0] for row in rows).most_common(1)[0][1]
    return (sum(row[0] == row[1] for row in rows) - majority_count) / len(rows)


@pytest.mark.parametrize(("data", "gain"), [("small_data", 0.2), ("medium_data", 0.3)])
def test_sentiment_accuracy(spark, request, data, gain):
    rows = labelled_predictions(
        queries.learn_sentiment(spark, request.getfixturevalue(data))
    )
    assert accuracy_gain_over_majority_baseline(rows) >= gain


@pytest.mark.parametrize(
    ("data", "gain"), [("small_data", 0.35), ("medium_data", 0.55)]
)
def test_topic_accuracy_and_confidence(spark, request, data, gain):
    rows = labelled_predictions(
        queries.learn_topic(spark, request.getfixturevalue(data))
    )
    assert accuracy_gain_over_majority_baseline(rows) >= gain
    assert {label for row in rows for label in row[:2]} <= set(TOPICS)
    correct_confidences = [
        confidence for actual, predicted, confidence in rows if actual == predicted
    ]
    incorrect_confidences = [
        confidence for actual, predicted, confidence in rows if actual != predicted
    ]
    assert fmean(correct_confidences) > fmean(incorrect_confidences)


@pytest.mark.parametrize(("data", "ratio"), [("small_data", 1.0), ("medium_data", 0.8)])
def test_sentiment_score_rmse(spark, request, data, ratio):
    rows = labelled_predictions(
        queries.learn_sentiment_score(spark, request.getfixturevalue(data))
    )
    rmse = fmean((actual - predicted) ** 2 for actual, predicted in rows) ** 0.5
    assert rmse < ratio * float(pstdev(actual for actual, _ in rows))


def test_labels_after_cutoff_do_not_leak_into_training(spark, tmp_path):
    feedback = [
        feedback_row(1, raw_text="lovely"),
        feedback_row(2, raw_text="awful"),
        feedback_row(3, raw_text=" "),
    ]
    feedback += [
        feedback_row(row_id, raw_text="lovely", ingested_at=hours_after_noon(1))
        for row_id in range(10, 30)
    ]
    results = [
        result(0, 1, sentiment="negative", processed_at=hours_after_noon(-1)),
        result(1, 1, sentiment="positive"),
        *(
            result(row_id, row_id, sentiment="negative")
            for row_id in [2, *range(10, 30)]
        ),
    ]
    input_dfs = make_df(spark, RAW_FEEDBACK, feedback), make_df(
        spark, PROCESSED_FEEDBACK, results
    )
    evaluation = train_and_evaluate(
        *input_dfs, SENTIMENT, hours_after_noon(1), str(tmp_path / "first")
    )
    assert sorted_values(evaluation.predictions, "feedback_id") == [3, *range(10, 30)]
    assert set(
        values(evaluation.predictions.where("feedback_id > 3"), "predicted")
    ) == {"positive"}
    assert evaluation.quality == 0
    with pytest.raises(ValueError, match="no labelled feedback"):
        train_and_evaluate(
            *input_dfs, SENTIMENT, hours_after_noon(0), str(tmp_path / "second")
        )


def test_learned_model_enriches_entire_backlog(spark, odd_data):
    enriched_df = queries.enrich_with_learned_model(spark, odd_data).select(
        "feedback_id"
    )
    pending_sql = "SELECT feedback_id FROM ({{enrichment/pending_feedback}})"
    assert_matches_sql(enriched_df, odd_data, pending_sql)


def test_training_on_class_means_matches_training_on_all_examples(spark):
    rows = [
        ("lovely parcel", 0),
        ("lovely, lovely day", 0),
        ("", 0),
        ("awful parcel post", 1),
    ]
    df = spark.createDataFrame([*rows, rows[0], (" ", 2)], "raw_text string, label int")
    examples_df = with_features(df)
    model = TextClassifier.train(examples_df, F.col("label"), F.min("label")).model
    expected = NaiveBayes(smoothing=SMOOTHING).fit(examples_df)
    np.testing.assert_allclose(model.pi.toArray(), expected.pi.toArray(), rtol=1e-12)
    np.testing.assert_allclose(
        model.theta.toArray(), expected.theta.toArray(), rtol=1e-12
    )


@pytest.fixture
def long_history(spark, tmp_path, monkeypatch) -> str:
    """Write 200 examples per core and size tasks to about 50. Items 0 and 1 are unprocessed."""
    monkeypatch.setattr(training, "EXAMPLE_BYTES_PER_TASK", 2650)
    templates = [
        ("lovely parcel", "positive", "1", "Shipping / Delivery"),
        ("awful invoice", "negative", "-1", "Billing Issue"),
    ]
    columns = ("raw_text", "sentiment", "sentiment_score", "topic_label")
    rows = [dict(zip(columns, template)) for template in templates]
    rows *= 100 * spark.sparkContext.defaultParallelism + 1
    feedback = [feedback_row(row_id, **row) for row_id, row in enumerate(rows)]
    results = [result(row_id, row_id, **row) for row_id, row in enumerate(rows)][2:]
    for table, table_rows in ((RAW_FEEDBACK, feedback), (PROCESSED_FEEDBACK, results)):
        make_df(spark, table, table_rows).write.parquet(
            table_path(str(tmp_path), table)
        )
    cue_terms(spark).write.parquet(table_path(str(tmp_path), CUE_TERMS))
    return str(tmp_path)


@pytest.fixture
def examples_per_task(spark, monkeypatch):
    """Patch training and return an accumulator that counts the examples read by each task."""
    accumulator = spark.sparkContext.accumulator(
        Counter(), AddingAccumulatorParam(Counter())
    )

    def count_example() -> bool:
        accumulator.add(Counter([TaskContext.get().taskAttemptId()]))
        return True

    counting_filter = F.udf(count_example, "boolean").asNondeterministic()()
    original_train = TextClassifier.train
    monkeypatch.setattr(
        TextClassifier,
        "train",
        lambda df, *args: original_train(df.where(counting_filter), *args),
    )
    return accumulator


def test_training_all_targets_limits_examples_per_task(
    spark, long_history, examples_per_task
):
    enriched_df = queries.enrich_with_learned_model(spark, long_history)
    assert sorted_values(
        enriched_df, "feedback_id", "sentiment", "sentiment_score", "topic_label"
    ) == [
        (0, "positive", "1.000", "Shipping / Delivery"),
        (1, "negative", "-1.000", "Billing Issue"),
    ]
    assert max(examples_per_task.value.values()) <= 100


def test_sentiment_training_limits_examples_per_task(
    spark, long_history, examples_per_task
):
    predictions_df = queries.learn_sentiment(
        spark, long_history, cutoff=hours_after_noon(1)
    )
    assert sorted_values(predictions_df) == [
        (0, None, "positive"),
        (1, None, "negative"),
    ]
    assert max(examples_per_task.value.values()) <= 100


def test_topic_training_limits_examples_per_task(
    spark, long_history, examples_per_task
):
    predictions_df = queries.learn_topic(
        spark, long_history, cutoff=hours_after_noon(1)
    )
    assert sorted_values(predictions_df) == [
        (0, None, "Shipping / Delivery", "1.000"),
        (1, None, "Billing Issue", "1.000"),
    ]
    assert max(examples_per_task.value.values()) <= 100
