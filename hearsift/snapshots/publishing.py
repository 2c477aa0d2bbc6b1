"""Publish reports for BI tools and the dashboard.

Output directories use the warehouse layout, so each run replaces all its datasets atomically and
readers never see a partial write. Use `Snapshot.paths` to locate a dataset's Parquet data.
"""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.functions.dates import utc_today
from hearsift.operators.execution import checkpoint_eagerly, run_in_parallel
from hearsift.plans import dashboard
from hearsift.plans.common import join_feedback_results
from hearsift.plans.views import BASE_VIEW, feedback_enriched, summary_views
from hearsift.schema import Table
from hearsift.snapshots.progress import (
    new_results_predicate,
    read_new_pairs,
    results_bookmark,
)
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.warehouse import Snapshot, Transaction, Warehouse
from hearsift.warehouse.catalog import qualified_name

_AGGREGATE_KEYS = ("week_start", "source", "topic_label")


def read_stored_pairs(snapshot: Snapshot) -> DataFrame:
    return join_feedback_results(
        snapshot.read(RAW_FEEDBACK), snapshot.read(PROCESSED_FEEDBACK)
    )


def register_sql_views(snapshot: Snapshot, today: date) -> None:
    """Register the warehouse tables and the six views as temp views, without writing any data."""
    pairs_df = read_stored_pairs(snapshot)
    _register_temp_views({name: snapshot.read(name) for name in snapshot.tables})
    _register_temp_views({BASE_VIEW: feedback_enriched(pairs_df)})
    _register_temp_views(
        summary_views(pairs_df, snapshot.read(PROCESSED_FEEDBACK), today)
    )


def publish_views(
    warehouse: Warehouse,
    today: date | None = None,
    output_path: str | None = None,
    database: str | None = None,
) -> Snapshot:
    """Materialize the six views as extracts and register them by name in the Spark catalog.

    Feedback and results are joined once, for the base view, and downstream views read its extract.
    Extracts are written to `output_path` (default: the warehouse's `extracts` subdirectory) and
    registered in `database` (default: the current database), replacing any live views.
    """
    snapshot = warehouse.snapshot()
    extracts = Warehouse(
        warehouse.spark, output_path or f"{warehouse.location}/extracts"
    )
    with extracts.transaction() as transaction:
        base_df = _update_base_extract(transaction, snapshot)
        summaries = summary_views(
            base_df, snapshot.read(PROCESSED_FEEDBACK), today or utc_today()
        )
        _write(transaction, summaries)
    names = (BASE_VIEW, *summaries)
    extracts.show_in_catalog(
        {qualified_name(warehouse.spark, database, name): name for name in names}
    )
    return extracts.snapshot()


def _update_base_extract(
    transaction: Transaction, source_snapshot: Snapshot
) -> DataFrame:
    """Refresh the base extract, appending when possible to avoid rewriting all feedback text."""
    pairs_df = read_stored_pairs(source_snapshot)
    table = Table.shaped_like(BASE_VIEW, feedback_enriched(pairs_df))
    is_new = new_results_predicate(
        source_snapshot, transaction.bookmarks.get(BASE_VIEW)
    )
    if is_new is None:
        transaction.replace(table, feedback_enriched(pairs_df))
    else:
        transaction.append(
            table, feedback_enriched(read_new_pairs(source_snapshot, is_new))
        )
    transaction.bookmarks[BASE_VIEW] = results_bookmark(source_snapshot)
    return transaction.read(table)


def refresh_dashboard(
    warehouse: Warehouse, today: date, output_path: str, with_overview: bool = True
) -> Snapshot:
    """Write the dashboard datasets for every combination of period and source filters.

    `with_overview` adds the three unfiltered widgets. They need the full-history aggregates stored
    in the warehouse, whereas the other widgets need only the longest period.
    """
    recent_df = dashboard.filter_to_period(
        read_stored_pairs(warehouse.snapshot()), today, max(dashboard.PERIODS)
    )
    if with_overview:
        aggregates_df = _refresh_aggregates(warehouse)
    else:
        aggregates_df = checkpoint_eagerly(
            dashboard.aggregate_pairs(recent_df, *_AGGREGATE_KEYS)
        )

    group_columns = list(dashboard.FILTER_COLUMNS)
    expanded_df = dashboard.expand_by_filter(aggregates_df, today)
    keywords_df = (
        dashboard.expand_by_filter(
            dashboard.count_negative_keywords(recent_df, "week_start", "source"), today
        )
        .groupBy(*group_columns, "keyword")
        .agg(F.sum("frequency").alias("frequency"))
    )
    # Add a null-metric row per filter combination so KPI cards appear even without feedback.
    combinations_df = dashboard.filter_combinations(warehouse.spark)
    datasets = {
        "headline_cards": dashboard.kpi_cards(
            expanded_df.unionByName(combinations_df, allowMissingColumns=True),
            group_columns,
        ),
        "weekly_trend": dashboard.trend_series(expanded_df, by=group_columns),
        "rolling_sentiment": dashboard.rolling_net_sentiment(
            expanded_df, group_columns
        ),
        "topics": dashboard.topic_table(expanded_df, group_columns),
        "topic_bars": dashboard.topic_bars(expanded_df, by=group_columns),
        "negative_keywords": dashboard.keyword_cloud(keywords_df, by=group_columns),
    }
    if with_overview:
        datasets |= {
            "kpi_deltas": dashboard.kpi_deltas(aggregates_df, today),
            "source_share": dashboard.source_share(aggregates_df),
            "alert_feed": dashboard.alert_feed(aggregates_df, today),
        }
    target = Warehouse(warehouse.spark, output_path)
    with target.transaction() as transaction:
        _write(transaction, datasets)
    return target.snapshot()


def _refresh_aggregates(warehouse: Warehouse) -> DataFrame:
    """Refresh the stored aggregates incrementally, or recompute them in full after a rewrite."""
    with warehouse.transaction() as transaction:
        aggregates_df = dashboard.aggregate_pairs(
            read_stored_pairs(transaction), *_AGGREGATE_KEYS
        )
        table = Table.shaped_like("dashboard_tallies", aggregates_df)
        if (
            is_new := new_results_predicate(
                transaction, transaction.bookmarks.get(table.name)
            )
        ) is not None:
            delta_df = dashboard.aggregate_pairs(
                read_new_pairs(transaction, is_new), *_AGGREGATE_KEYS
            )
            aggregates_df = dashboard.sum_aggregates(
                transaction.read(table).union(delta_df), *_AGGREGATE_KEYS
            )
        transaction.bookmarks[table.name] = results_bookmark(transaction)
        return transaction.replace(table, aggregates_df).rows


def _register_temp_views(views: Mapping[str, DataFrame]) -> None:
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def _write(transaction: Transaction, datasets: Mapping[str, DataFrame]) -> None:
    """Overwrite the given datasets in parallel."""
    writes = [
        partial(transaction.replace, Table.shaped_like(name, df), df)
        for name, df in datasets.items()
    ]
    run_in_parallel(transaction.spark, *writes)
