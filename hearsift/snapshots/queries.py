"""Run the snapshot jobs against a shallow clone of a data folder's tables.

Refresh jobs are replayed in two runs: first on results up to a cutoff, then on all results.
"""

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearsift.functions.dates import monday_of, utc_midnight, utc_today
from hearsift.operators.execution import new_scratch_path
from hearsift.snapshots import publishing
from hearsift.snapshots.alerts import acknowledge_alerts, refresh_alerts
from hearsift.snapshots.weekly_summary import (
    build_weekly_summary,
    refresh_weekly_summary,
)
from hearsift.tables import (
    ALERT_ACKS,
    PROCESSED_FEEDBACK,
    RAW_FEEDBACK,
    TOPIC_SPIKE_ALERTS,
)
from hearsift.warehouse.catalog import qualified_name
from hearsift.warehouse.data_folders import read_table, shallow_clone


def _day_of_last_week(weekday: int) -> datetime:
    """Return midnight UTC on the given weekday of last week (Monday is 0)."""
    return utc_midnight(monday_of(utc_today()) + timedelta(days=weekday - 7))
