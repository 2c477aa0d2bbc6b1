"""Tests that materialized reports preserve their IDs across refreshes and match a full rebuild."""

from datetime import date
from hearsift.maintenance.compaction import compact_tables
from hearsift.maintenance.deletion import delete_feedback
from hearsift.snapshots.live_views import VIEW_DEFINITIONS, define_live_views
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse.data_folders import shallow_clone
from tests.comparison import assert_matches_sql
from tests.rows import LAST_DAY, hours_after_noon, result, values

OLD_WEEK, NEW_WEEK = "2025-04-28", "2025-05-05"


def collect_by_week_and_source(summary_df) -> dict:
    return {(str(row.week_start), row.source): row for row in summary_df.collect()}


def test_live_views_match_report_sql_from_another_session(spark, data_dir):
    warehouse = shallow_clone(spark, data_dir, RAW_FEEDBACK, PROCESSED_FEEDBACK)
    define_live_views(warehouse, LAST_DAY)
    other_session = spark.newSession()
    for view_name in VIEW_DEFINITIONS:
        assert_matches_sql(
            other_session.sql(f"FROM {view_name}"),
            data_dir,
            "{{plans/" + view_name + "}}",
        )
