"""Tests that table maintenance jobs make only the intended changes and are idempotent."""

from hashlib import sha256

import pytest

from hearsift.enrichment.backlog import enrich_backlog
from hearsift.enrichment.reprocessing import reprocess_outdated
from hearsift.maintenance.compaction import compact_tables, read_file_key_ranges
from hearsift.maintenance.deletion import delete_feedback, delete_duplicate_feedback
from hearsift.maintenance.tidying import reconcile_processed_flags, deduplicate_results
from hearsift.tables import DELETE_REQUESTS, PROCESSED_FEEDBACK, RAW_FEEDBACK, RUN_LOG
from hearsift.warehouse.data_folders import read_table, shallow_clone
from tests.comparison import assert_matches_sql
from tests.rows import cue_terms, result, values


@pytest.fixture
def copy(spark, odd_data):
    return shallow_clone(spark, odd_data, RAW_FEEDBACK, PROCESSED_FEEDBACK)


def test_deduplication_keeps_only_latest_results(odd_data, copy):
    deduplicate_results(copy)
    assert deduplicate_results(copy).where("results_dropped > 0").isEmpty()
    assert_matches_sql(
        copy.read(PROCESSED_FEEDBACK), odd_data, "{{plans/latest_results}}"
    )


def test_flag_reconciliation_updates_only_is_processed(odd_data, copy):
    reconcile_processed_flags(copy)
    assert (
        reconcile_processed_flags(copy).where("was_processed != is_processed").isEmpty()
    )
    has_result = "feedback_id IN (SELECT feedback_id FROM processed_feedback)"
    expected_sql = f"SELECT * REPLACE ({has_result} AS is_processed) FROM raw_feedback"
    assert_matches_sql(copy.read(RAW_FEEDBACK), odd_data, expected_sql)
