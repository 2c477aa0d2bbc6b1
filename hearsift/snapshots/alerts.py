"""Maintain the topic_spike_alerts table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.plans.common import join_feedback_results
from hearsift.plans.trends import topic_week_counts, week_over_week
from hearsift.snapshots.weekly_summary import current_totals
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK, TOPIC_SPIKE_ALERTS
from hearsift.warehouse import Snapshot, Warehouse

_ALERT_KEY = list(TOPIC_SPIKE_ALERTS.unique)
_METRIC_COLUMNS = ("current_count", "previous_count", "pct_change", "severity")


def detect_spikes(
    snapshot: Snapshot, processed_before: datetime | None = None
) -> DataFrame:
    """Return the weeks in which a topic's volume increased.

    A topic's first week has no baseline and is excluded. If the weekly summary is up to date, the
    counts come from its totals, which avoids scanning the full history.
    """
    totals_df = None if processed_before else current_totals(snapshot)
    if totals_df is not None:
        counts_df = totals_df.groupBy(_ALERT_KEY).agg(
            F.sum("total_feedback").alias("current_count")
        )
    else:
        results_df = snapshot.read(PROCESSED_FEEDBACK)
        if processed_before:
            results_df = results_df.where(F.col("processed_at") < processed_before)
        counts_df = topic_week_counts(
            join_feedback_results(snapshot.read(RAW_FEEDBACK), results_df)
        )
    return week_over_week(counts_df).where("pct_change > 0")


def refresh_alerts(
    warehouse: Warehouse, processed_before: datetime | None = None
) -> DataFrame:
    """Upsert detected spikes into the alerts table and return the table.

    Uses all results unless `processed_before` sets a cutoff. Matched alerts get updated metrics and
    keep their id, detection time and acknowledgement. Unmatched existing alerts are unchanged.
    """
    with warehouse.transaction() as transaction:
        spikes_df = detect_spikes(transaction, processed_before).alias("found")
        existing_df = transaction.read(TOPIC_SPIKE_ALERTS).alias("stored")
        merged_df = spikes_df.join(existing_df, _ALERT_KEY, "full").selectExpr(
            "alert_id",
            "coalesce(detected_at, current_timestamp()) AS detected_at",
            *_ALERT_KEY,
            *(
                f"coalesce(found.{name}, stored.{name}) AS {name}"
                for name in _METRIC_COLUMNS
            ),
            "coalesce(is_acknowledged, false) AS is_acknowledged",
        )
        with_ids_df = transaction.with_new_ids(TOPIC_SPIKE_ALERTS, merged_df)
        return transaction.replace(TOPIC_SPIKE_ALERTS, with_ids_df).rows


def acknowledge_alerts(warehouse: Warehouse, acks_df: DataFrame) -> DataFrame:
    """Mark alerts as acknowledged and return the table.

    Acknowledgements are matched on alert_id if that column is present, otherwise on exact
    week_start and topic_label. Unmatched acknowledgements are ignored.
    """
    join_keys = ["alert_id"] if "alert_id" in acks_df.columns else _ALERT_KEY
    ack_keys_df = acks_df.select(join_keys).distinct().withColumn("seen", F.lit(True))
    with warehouse.transaction() as transaction:
        alerts_df = (
            transaction.read(TOPIC_SPIKE_ALERTS)
            .join(ack_keys_df, join_keys, "left")
            .withColumn(
                "is_acknowledged", F.expr("is_acknowledged OR seen IS NOT NULL")
            )
        )
        return transaction.replace(TOPIC_SPIKE_ALERTS, alerts_df).rows
