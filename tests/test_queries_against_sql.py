"""Tests that every query with a SQL equivalent exactly matches DuckDB's result for that SQL."""

import inspect

import pytest

from hearsift.enrichment import queries as enrichment
from hearsift.ingest import queries as ingest
from hearsift.maintenance import queries as maintenance
from hearsift.plans import queries as plans
from hearsift.snapshots import queries as snapshots
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.verification import equivalent_sql
from hearsift.warehouse import queries as warehouse
from tests.comparison import assert_has_new_ids, assert_matches_sql

QUERIES_WITH_SQL_EQUIVALENT = [
    query
    for module in (warehouse, ingest, enrichment, maintenance, plans, snapshots)
    for _, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and equivalent_sql(query)
]


@pytest.mark.parametrize("stated_query", QUERIES_WITH_SQL_EQUIVALENT)
def test_query_matches_equivalent_sql(result_of, data_dir, stated_query):
    assert_matches_sql(
        result_of(stated_query, data_dir), data_dir, equivalent_sql(stated_query)
    )


@pytest.mark.parametrize(
    ("query", "table", "sql"),
    [
        (
            ingest.load_staged_feedback,
            RAW_FEEDBACK,
            "{{ingest/insertable_staged_rows}}",
        ),
        (
            enrichment.enrich_backlog,
            PROCESSED_FEEDBACK,
            "{{enrichment/backlog_results}}",
        ),
        (
            enrichment.store_model_responses,
            PROCESSED_FEEDBACK,
            "{{enrichment/storable_responses}}",
        ),
    ],
)
def test_appended_rows_match_equivalent_sql_and_have_new_ids(
    spark, data_dir, query, table, sql
):
    appended_df = query(spark, data_dir)
    assert_matches_sql(appended_df.drop(table.id_column), data_dir, sql)
    assert_has_new_ids(appended_df, data_dir, table)
