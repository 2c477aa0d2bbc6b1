"""Tests for physical plan properties that determine whether a query scales to very large tables."""

import re

import pytest
from hearsift.enrichment.backlog import enrich_backlog
from hearsift.enrichment.queries import load_word_list_model
from hearsift.ingest import queries as ingest
from hearsift.operators.joins import IdFilter
from hearsift.plans import queries as plans
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK, STAGED_FEEDBACK
from hearsift.warehouse.data_folders import read_table, shallow_clone
from tests.rows import physical_plan, result, settings, values


@pytest.fixture
def large(spark):
    """Yield a session with automatic broadcast joins disabled to simulate planning for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield spark


def get_plan_operators(df) -> list[str]:
    """Return the physical plan's operator names, ordered from the leaves to the root."""
    return re.findall(r"^\(\d+\) (\w+)", physical_plan(df), flags=re.MULTILINE)


def test_labelling_avoids_shuffle_and_tokenizes_each_text_once(large, small_data):
    labelled_df = load_word_list_model(large, small_data).answer(
        read_table(large, small_data, RAW_FEEDBACK)
    )
    assert "Exchange" not in get_plan_operators(labelled_df)
    assert physical_plan(labelled_df).count("regexp_extract_all(") == 1


def test_normalization_avoids_shuffle_and_parses_each_record_once(spark, small_data):
    normalized_df = ingest.union_sources(spark, small_data)
    assert "Exchange" not in get_plan_operators(normalized_df)
    assert (
        physical_plan(normalized_df).count("regexp_extract_all(concat(,, record_text")
        == 1
    )


def test_source_share_aggregates_result_ids_before_sort_merge_join(large, small_data):
    operators = get_plan_operators(plans.source_share(large, small_data))
    assert operators.index("HashAggregate") < operators.index("SortMergeJoin")


def test_join_is_pruned_unless_is_processed_is_selected(spark, small_data):
    warehouse = shallow_clone(spark, small_data, RAW_FEEDBACK, PROCESSED_FEEDBACK)
    enrich_backlog(warehouse, load_word_list_model(spark, small_data))
    feedback_df = warehouse.read(RAW_FEEDBACK)
    assert "Join" in physical_plan(feedback_df.select("is_processed"))
    assert "Join" not in physical_plan(feedback_df.select("source"))
