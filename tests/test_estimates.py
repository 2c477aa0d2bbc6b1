"""Tests that sketch-based reports stay within their documented error bounds."""

import math

from hearsift.plans import complaints, queries
from tests.comparison import run_sql
from tests.rows import values


def assert_frequency_estimates(
    estimates: list[tuple], exact_counts: dict[str, int], total: int
) -> None:
    frequent_keywords = {
        keyword for keyword, count in exact_counts.items() if count >= 0.005 * total
    }
    assert frequent_keywords <= {keyword for keyword, _, _ in estimates}
    for keyword, estimate, occurrences in estimates:
        assert exact_counts[keyword] >= 0.004 * total
        assert abs(estimate - exact_counts[keyword]) <= 0.001 * total
        assert occurrences == total


def test_approx_negative_keywords(spark, data_dir):
    counts = run_sql(
        data_dir,
        """SELECT keyword, sum(frequency)::BIGINT AS n FROM ({{plans/vw_keyword_frequency}})
           WHERE sentiment = 'negative' GROUP BY ALL""",
    )
    exact_counts = {row["keyword"]: row["n"] for row in counts.to_pylist()}
    estimates = values(queries.approx_negative_keywords(spark, data_dir))
    assert_frequency_estimates(estimates, exact_counts, sum(exact_counts.values()))


def test_frequent_keywords_when_cardinality_exceeds_sketch_capacity(spark):
    keyword_expr = """CASE WHEN id % 3 = 0 THEN 'hot'
                      WHEN id % 600 IN (1, 2, 4) THEN 'just in'
                      WHEN id % 600 IN (5, 7) THEN 'just out'
                      ELSE 'rare' || id END"""
    results_df = spark.range(600_000).selectExpr(
        "'negative' AS sentiment", f"array({keyword_expr}) AS extracted_keywords"
    )
    exact_counts = {"hot": 200_000, "just in": 3_000, "just out": 2_000}
    assert_frequency_estimates(
        values(complaints.approx_frequent_keywords(results_df)), exact_counts, 600_000
    )


def test_processing_delay_quantiles(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT source, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS month,
                  list(delay ORDER BY delay) AS delays
           FROM (SELECT source, ingested_at,
                        (epoch_us(min(processed_at)) - epoch_us(ingested_at)) / 1e6 AS delay
                 FROM ({{plans/pairs}}) GROUP BY feedback_id, source, ingested_at)
           GROUP BY ALL""",
    )
    exact_delays = {
        (row["source"], row["month"]): row["delays"] for row in groups.to_pylist()
    }
    report_rows = queries.approx_processing_delay(spark, data_dir).collect()
    assert len(report_rows) == len(exact_delays)
    for source, month, count, *estimates in report_rows:
        delays = exact_delays[source, month]
        assert count == len(delays) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count + 1), count)
            assert delays[min_rank - 1] <= estimate <= delays[max_rank - 1]


def test_complaint_reach_is_within_error_bounds_at_high_cardinality(spark):
    pairs_df = spark.range(300_000).selectExpr(
        "'negative' AS sentiment",
        "'Other' AS topic_label",
        "date_add(DATE '2025-05-05', int(7 * (id % 2))) AS week_start",
        "week_start AS feedback_date",
        "'yelp' AS source",
        "string(id % 100001) AS author",
        "string(NULL) AS product_name",
    )
    for row in complaints.complaint_reach(pairs_df).collect():
        assert abs(row.est_authors - 100_001) <= 5_000 and row.est_products == 0
