"""A naive Bayes text classifier using feature hashing.

Training takes one aggregation regardless of dataset size, and hashing avoids collecting a
vocabulary. On stored results it scores within a few points of logistic regression, which needs a
pass over the data for every iteration.
"""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearsift.functions.text import words
from hearsift.operators.execution import cached
from hearsift.sources.filesystem import FileSystem

NUM_HASH_BUCKETS = 2**16

# Kept small because feature vectors are L2-normalized, so each word adds only a fractional weight.
SMOOTHING = 0.01


def with_features(df: DataFrame) -> DataFrame:
    """Replace `raw_text` with the `features` vector used for training and prediction.

    L2 normalization prevents overconfident predictions on long texts.
    """
    hashing_tf = HashingTF(
        numFeatures=NUM_HASH_BUCKETS, binary=True, inputCol="words", outputCol="hashed"
    )
    hashed = hashing_tf.transform(df.withColumn("words", words("raw_text")))
    normalized = Normalizer(inputCol="hashed", outputCol="features").transform(hashed)
    return normalized.drop("raw_text", "words", "hashed")


def _class_means(examples: DataFrame, class_sizes: list[int]) -> DataFrame:
    """Return one row per `label`, with its `size` and the mean of its sparse `features` vectors.

    Partial sums are shuffled by class and bucket, so the examples can be split across any number
    of tasks, and the task that assembles a class vector receives only one value per bucket.
    """
    vector = F.unwrap_udt("features")
    entries = examples.select(
        "label", F.inline(F.arrays_zip(vector["indices"], vector["values"]))
    )
    zero_weights = examples.sparkSession.range(
        len(class_sizes) * NUM_HASH_BUCKETS
    ).selectExpr(
        f"id div {NUM_HASH_BUCKETS} AS label",
        f"id % {NUM_HASH_BUCKETS} AS bucket",
        "0D AS weight",
    )
    class_size = F.lit(class_sizes)[F.col("label").cast("int")]
    means = (
        zero_weights.union(entries)
        .groupBy("label", "bucket")
        .agg((F.sum("weight") / class_size).alias("mean"))
    )
    ordered_means = F.sort_array(F.collect_list(F.struct("bucket", "mean")))["mean"]
    return means.groupBy("label").agg(
        class_size.alias("size"), array_to_vector(ordered_means).alias("features")
    )


@dataclass(frozen=True)
class TextClassifier:
    """A trained model and the output value for each of its classes."""

    model: NaiveBayesModel
    values: list[Any]

    @classmethod
    def train(
        cls, examples: DataFrame, category: Column, value: Column
    ) -> "TextClassifier":
        """Fit a classifier that predicts `category` from `features`.

        `value` is an aggregate expression that computes each class's output value.
        """
        classes = sorted(examples.groupBy(category).agg(value, F.count("*")).collect())
        if not classes:
            raise ValueError("there is no labelled feedback to learn from")
        categories, values, class_sizes = map(list, zip(*classes))
        label_index = F.array_position(F.lit(categories), category) - 1
        indexed_examples = examples.select("features", label_index.alias("label"))
        # For naive Bayes, fitting on size-weighted class means is the same as fitting on all rows.
        with cached(_class_means(indexed_examples, class_sizes)) as means:
            return cls(
                NaiveBayes(smoothing=SMOOTHING, weightCol="size").fit(means), values
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        values = json.loads(FileSystem(spark, path).read_text(f"{path}/values.json"))
        return cls(NaiveBayesModel.load(f"{path}/model"), values)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to `path`, which must not already contain one."""
        self.model.save(f"{path}/model")
        FileSystem(spark, path).create_text(
            f"{path}/values.json", json.dumps(self.values)
        )

    def with_probabilities(self, df: DataFrame) -> DataFrame:
        """Score the `features` column and add `probabilities`, an array ordered like `values`."""
        scored = self.model.transform(df)
        return scored.select(
            *df.columns, vector_to_array("probability").alias("probabilities")
        )
