"""Tests for substring deduplication."""

import random

import pytest

from hearsift.llm.queries import read_table
from hearsift.llm.substrings import DIFFERENCE_COVERS, remove_duplicate_substrings
from tests.rows import physical_plan


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_covers_generate_all_residues(period, cover):
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_executed_plan_scans_documents_once(spark, small_data):
    deduplicated_df = remove_duplicate_substrings(
        read_table(spark, small_data, "documents")
    )
    deduplicated_df.collect()
    executed_plan = physical_plan(deduplicated_df).partition("== Initial Plan ==")[0]
    assert executed_plan.count("Scan parquet") == 1
