"""Tests for report boundary conditions and sort order, using hand-computed expected values."""

from datetime import date
from hearsift.plans import (
    audits,
    dashboard,
    products,
    queries,
    routing,
    sentiment,
    views,
)
from hearsift.tables import PROCESSED_FEEDBACK, RAW_FEEDBACK
from hearsift.vocabulary import TOPICS
from tests.rows import (
    hours_after_noon,
    make_df,
    feedback_row,
    make_pairs,
    result,
    sorted_values,
    values,
)

TODAY = date(2025, 5, 7)
NEGATIVE = {"sentiment": "negative"}


def test_sunday_ends_the_week_and_is_day_zero(spark):
    pairs_df = make_pairs(spark, (1, {"feedback_date": "2025-05-04"}), (1, {}))
    assert sorted_values(
        views.feedback_enriched(pairs_df), "week_start", "day_of_week"
    ) == [
        ("2025-04-28", 0),
        ("2025-05-05", 1),
    ]
    assert values(sentiment.volume_by_weekday(pairs_df), "day_name") == [
        "Sunday   ",
        "Monday   ",
    ]


def test_severity_uses_absolute_increase_since_last_week_with_data(spark):
    increase_by_topic = {"a": 19, "b": 20, "c": 49, "d": 50}
    baseline_week = {"feedback_date": "2025-03-03"}
    pairs_df = make_pairs(
        spark,
        *(
            (10, baseline_week | {"topic_label": topic})
            for topic in [*increase_by_topic, "gone"]
        ),
        *(
            (10 + increase, {"topic_label": topic})
            for topic, increase in increase_by_topic.items()
        ),
        (50, {"topic_label": "new"}),
    )
    assert values(
        views.topic_spikes(pairs_df, TODAY), "topic_label", "pct_change", "severity"
    ) == [
        ("d", "500.00", "critical"),
        ("c", "490.00", "warning"),
        ("b", "200.00", "warning"),
        ("a", "190.00", "info"),
        ("new", None, "critical"),
    ]
    alerts_df = dashboard.alert_feed(
        dashboard.aggregate_pairs(pairs_df, "week_start", "topic_label"), TODAY
    )
    assert values(alerts_df, "week_label", "delta_label")[0] == (
        "05 May–11 May",
        "+500%",
    )


def test_null_week_is_compared_to_latest_week_and_sorted_first(spark):
    first_week = {"feedback_date": "2025-04-28"}
    null_date = {"feedback_date": None}
    pairs_df = make_pairs(
        spark,
        (1, first_week | NEGATIVE),
        (4, first_week),
        (1, NEGATIVE),
        (3, {}),
        (1, null_date),
    )
    assert values(sentiment.weekly_negative_spikes(pairs_df)) == [
        (None, 1, "0.00", "25.00", "-25.00", "✅ NORMAL"),
        ("2025-05-05", 4, "25.00", "20.00", "5.00", "⚠️  WATCH"),
        ("2025-04-28", 5, "20.00", None, "0.00", "🚨 SPIKE"),
    ]
    weeks_desc = [None, "2025-05-05", "2025-04-28"]
    assert values(sentiment.rolling_sentiment(pairs_df), "week_start") == weeks_desc
    assert (
        values(views.weekly_sentiment_trend(pairs_df), "week_start") == weeks_desc[1:]
    )
    assert values(views.topic_distribution(pairs_df), "feedback_count") == [
        1,
        3,
        1,
        4,
        1,
    ]


def test_top_negative_topics_breaks_ties_alphabetically(spark):
    pairs_df = make_pairs(
        spark, *((1, NEGATIVE | {"topic_label": topic}) for topic in TOPICS)
    )
    assert (
        values(sentiment.top_negative_topics(pairs_df), "topic_label")
        == sorted(TOPICS)[:10]
    )


def test_worst_products_requires_five_reviews_and_sorts_null_scores_last(spark):
    pairs_df = make_pairs(
        spark,
        (4, {"product_name": "few", "sentiment_score": "-1"}),
        (5, {"product_name": "blank"}),
        (5, {"product_name": "liked", "sentiment_score": "1"}),
    )
    assert values(products.worst_products(pairs_df), "product_name") == [
        "liked",
        "blank",
    ]


def test_trend_pct_respects_channel_filter_and_includes_hidden_series_in_total(spark):
    pairs_df = make_pairs(spark, (1, NEGATIVE | {"source": "support_ticket"}), (3, {}))
    for channel, expected_pct in (("all", "25.0"), ("support", "100.0")):
        filtered_df = dashboard.DashboardFilter(4, channel).select(
            pairs_df, date(2025, 6, 8)
        )
        weekly_counts_df = dashboard.aggregate_pairs(filtered_df, "week_start")
        assert values(
            dashboard.trend_series(weekly_counts_df, ["negative"]), "pct"
        ) == [expected_pct]


def test_detects_orphaned_and_duplicate_results(spark):
    results_df = make_df(spark, PROCESSED_FEEDBACK, [result(1, 9), result(2, 9)])
    feedback_df = make_df(spark, RAW_FEEDBACK, [feedback_row(1)])
    mismatches_df = audits.result_count_mismatches(feedback_df, results_df)
    assert sorted_values(mismatches_df) == [
        (9, "no_feedback", 2),
        (9, "several_results", 2),
    ]


def test_scorecard_counts_all_violation_types_and_includes_passing_rules(spark):
    feedback = [
        feedback_row(1),
        feedback_row(1),
        feedback_row(2, source="x" * 51, rating="5.1"),
        feedback_row(3, raw_text=None),
    ]
    results = [result(1, 1), result(2, 9), result(3, 9), result(4, None)]
    rows_by_table = {RAW_FEEDBACK: feedback, PROCESSED_FEEDBACK: results}
    dfs_by_table = {
        table: make_df(spark, table, rows) for table, rows in rows_by_table.items()
    }
    scorecard_df = audits.rule_scorecard(dfs_by_table)
    assert sorted_values(
        scorecard_df.where("violation_count > 0 OR column_name = 'author'")
    ) == [
        ("processed_feedback", "feedback_id", "not_null", 1),
        ("processed_feedback", "feedback_id", "reference", 2),
        ("raw_feedback", "author", "length", 0),
        ("raw_feedback", "feedback_id", "unique", 1),
        ("raw_feedback", "rating", "range", 1),
        ("raw_feedback", "raw_text", "not_null", 1),
        ("raw_feedback", "source", "domain", 1),
        ("raw_feedback", "source", "length", 1),
    ]


def test_tickets_are_queued_by_priority_then_age(spark):
    ticket_fields = {"source": "support_ticket"}
    billing_fields = NEGATIVE | {"topic_label": "Billing Issue"}
    feedback = [
        feedback_row(1, **ticket_fields, ingested_at=hours_after_noon(1)),
        feedback_row(2, **ticket_fields),
        feedback_row(
            3,
            **ticket_fields,
            raw_text="word " * 1900 + "I was CHARGED TWICE",
            ingested_at=hours_after_noon(2),
        ),
        feedback_row(4, **ticket_fields, raw_text=""),
        feedback_row(5, **ticket_fields, source_id="T-1"),
        feedback_row(
            0,
            **ticket_fields,
            source_id="T-1",
            ingested_at=hours_after_noon(3),
            raw_text="stored again, urgent",
        ),
        feedback_row(6),
    ]
    results = [
        result(feedback_id, feedback_id, **billing_fields)
        for feedback_id in (1, 2, 3, 5, 6)
    ]
    results.append(result(7, 5, sentiment="positive", processed_at=hours_after_noon(1)))
    routed_df = routing.route_tickets(
        make_df(spark, RAW_FEEDBACK, feedback),
        make_df(spark, PROCESSED_FEEDBACK, results),
    )
    assert sorted_values(
        routed_df, "team", "queue_position", "feedback_id", "priority"
    ) == [
        ("billing", 1, 3, "urgent"),
        ("billing", 2, 2, "high"),
        ("billing", 3, 1, "high"),
        ("front desk", 1, 4, "normal"),
        ("front desk", 2, 5, "low"),
    ]
