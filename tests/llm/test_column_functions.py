"""Tests for behavior shared by all text column functions."""

import pytest
from pyspark.sql import functions as F

from hearsift.llm import queries
from hearsift.llm.bpe import BpeCodec, tokenizer_path
from hearsift.llm.language import LanguageModel
from hearsift.llm.licenses import scan_licenses
from hearsift.llm.pii import find_pii, mask_pii
from hearsift.llm.quality import assess_quality
from hearsift.llm.secret_scan import find_secrets
from tests.rows import physical_plan

FUNCTIONS = {
    "licenses": lambda spark: scan_licenses,
    "secrets": lambda spark: find_secrets,
    "bpe": lambda spark: BpeCodec(
        spark, tokenizer_path(queries.WORD_TOKENIZER)
    ).round_trip,
    "quality": lambda spark: assess_quality,
    "pii": lambda spark: find_pii,
    "masking": lambda spark: mask_pii,
    "language": lambda spark: LanguageModel(
        {"en": b" one two ", "de": b" eins zwei "}
    ).identify,
}


@pytest.mark.parametrize("name", FUNCTIONS)
def test_invalid_utf8_is_treated_as_replacement_character(spark, name):
    # The first text deliberately contains invalid UTF-8.
    texts = F.array(F.lit(b"a \xff b").cast("string"), F.lit("a � b"))
    docs_df = spark.range(1, numPartitions=1).select(F.explode(texts).alias("text"))
    invalid_result, valid_result = docs_df.select(
        FUNCTIONS[name](spark)("text")
    ).collect()
    assert invalid_result == valid_result


@pytest.mark.parametrize("function", [find_secrets, assess_quality])
def test_native_operators_compile_to_single_projection(spark, small_data, function):
    docs_df = queries.read_table(spark, small_data, "documents")
    plan = physical_plan(docs_df.select(function("text")))
    assert plan.partition("\n\n")[0].count("Project") == 1
    assert "Python" not in plan and "Exchange" not in plan
    assert "ReadSchema: struct<text:string>" in plan
