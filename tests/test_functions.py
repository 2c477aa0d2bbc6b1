"""Tests for column expressions against hand-computed expected values."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearsift.functions.arithmetic import mean, percent_change, percentage
from hearsift.functions.parsing import (
    null_if_out_of_range,
    parse_date,
    parse_epoch_date,
    parse_number,
    parse_tenths,
)
from hearsift.functions.text import first_sentence, is_blank, most_frequent, words
from hearsift.sources.parquet import create_local_df
from tests.rows import values

CASES = {
    parse_number: {
        " +4.55 ": 4.55,
        "10": 10.0,
        "five": None,
        "5.": None,
        "1e0": None,
        "4\n": None,
    },
    parse_tenths: {
        "4.55": 4.6,
        "0.95": 1.0,
        "-0.25": -0.3,
        "5.04999999999999999999": 5.0,
    },
    parse_date: {
        "5/1/2025": "2025-05-01",
        " 2024-02-29 23:59:59 ": "2024-02-29",
        "2025-02-29": None,
        "2025-13-01": None,
        "2025-5-1": None,
        "2025-05-01 24:00:00": None,
        None: None,
    },
    parse_epoch_date: {
        "1303862400": "2011-04-27",
        "86399.99999999999999999": "1970-01-01",
        "-0.001": "1969-12-31",
        "-0.000": "1970-01-01",
        "9" * 400: None,
    },
    is_blank: {
        None: True,
        "": True,
        " \t\n\u00a0\u3000": True,
        " x ": False,
        "\u200b": False,
    },
    words: {
        "It's 4.2, CAFÉ_2 🙂画面": ["it", "s", "4", "2", "café", "2", "画面"],
        "?!": [],
    },
    first_sentence: {
        " Version\n4.2  is slow?! Really.": "Version 4.2 is slow?!",
        "no mark \n": "no mark",
        ". starts with one": ".",
        "Yes.\u00a0No.": "Yes.",
        "\u00a0": None,
    },
}


@pytest.mark.parametrize("function", CASES)
def test_text_function(spark, function):
    rows = [{"text": text} for text in CASES[function]]
    df = create_local_df(spark, rows, StructType.fromDDL("text string"))
    assert dict(values(df.select("text", function("text")))) == CASES[function]


def test_epoch_milliseconds_are_nulled_as_out_of_range(spark):
    date_col = null_if_out_of_range(parse_epoch_date(F.lit("1750000000000")))
    assert values(spark.range(1).select(date_col)) == [(None,)]


def test_mean_is_rounded_only_once(spark):
    scores_df = spark.range(20_001).selectExpr("if(id < 10000, 0.001, 0.000) AS score")
    assert values(scores_df.agg(mean("score"))) == [("0.000",)]


def test_percentages_round_half_away_from_zero(spark):
    percent_cols = [
        percentage(F.lit(1), F.lit(32)),
        percent_change(F.lit(31), F.lit(32)),
    ]
    assert values(spark.range(1).select(percent_cols)) == [("3.13", "-3.13")]


def test_percentages_stay_exact_for_trillions_of_rows(spark):
    total = 32 * 10**12
    percent_cols = [
        percentage(F.lit(10**12 + offset), F.lit(total)) for offset in (-1, 0)
    ]
    assert values(spark.range(1).select(percent_cols)) == [("3.12", "3.13")]


def test_million_character_text_is_not_truncated(spark):
    text_col = F.expr("repeat('v4.2 is ok ', 100000) || 'last last. ' || id")
    df = spark.range(1).select(
        text_col.alias("text"), F.sort_array(words(text_col)).alias("sorted")
    )
    stats_df = df.select(F.length(first_sentence("text")), most_frequent("sorted", 5))
    assert values(stats_df) == [(1_100_010, ["2", "is", "ok", "v4", "last"])]
