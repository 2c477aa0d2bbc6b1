"""Tests for language identification."""

import zlib

import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql import functions as F

from hearsift.llm.language import LanguageModel
from hearsift.llm.queries import language_id, read_table

ENGLISH = "the weather would have been better without their thoughts about everything"
GERMAN = "das Wetter wäre ohne ihre Gedanken über alles wahrscheinlich schöner gewesen"


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    rows = [("en", ENGLISH), ("en", ENGLISH), ("en", "more"), ("de", GERMAN)]
    edge_case_rows = [(None, "sans langue"), ("xx", None), ("yy", "123")]
    training_df = spark.createDataFrame(
        rows + edge_case_rows, "lang string, text string"
    )
    return LanguageModel.fit(
        training_df.withColumns({"draw": F.lit(1), "word": F.lit(None)})
    )


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    assert loaded == model and list(loaded.dictionaries) == ["en", "de"]
