"""Queries for the dashboard widgets.

Users filter by period (the last few complete weeks) and channel. Widgets read the small output of
`aggregate_pairs`, which must be grouped by at least the keys the widget displays. Set `by` to
`FILTER_COLUMNS` to compute a widget for all filter combinations at once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearsift.functions.arithmetic import (
    most_common_label,
    exact_sum,
    label_by_threshold,
    mean_from_totals,
    percent_change,
    percentage,
    safe_divide,
    round_to_decimal,
)
from hearsift.functions.dates import monday_of
from hearsift.functions.text import lookup
from hearsift.operators.ranking import top_n_per_group
from hearsift.plans.common import (
    explode_keywords,
    filter_negative,
    result_counts,
    sentiment_count,
    moving_average,
)
from hearsift.plans.trends import week_over_week
from hearsift.sources.parquet import create_local_df
from hearsift.vocabulary import SENTIMENTS

# Filter bar options: periods in weeks, and channels mapped to their source.
PERIODS = (4, 8, 12)
DEFAULT_PERIOD = 8
ALL_CHANNELS = "all"
CHANNELS = {
    "amazon": "amazon_review",
    "twitter": "twitter",
    "support": "support_ticket",
    "yelp": "yelp",
}
FILTER_COLUMNS = ("weeks", "channel")

# Labels for the channel donut chart. All other sources are grouped into one segment.
SOURCE_LABELS = {
    "amazon_review": "Amazon Reviews",
    "twitter": "Twitter/X",
    "support_ticket": "Support Tickets",
    "yelp": "Yelp",
}
OTHER_SOURCES_LABEL = "Other"

# Word cloud sizes as (starting rank, size). The top-ranked keywords default to "xl".
CLOUD_SIZES = ((12, "sm"), (8, "md"), (4, "lg"))


def filter_to_period(pairs: DataFrame, today: date, weeks: int) -> DataFrame:
    """Filter pairs to the last `weeks` complete weeks, excluding the current week."""
    current_week_start = monday_of(today)
    start_date = current_week_start - timedelta(weeks=weeks)
    end_date = current_week_start - timedelta(days=1)
    return pairs.where(F.col("feedback_date").between(start_date, end_date))


@dataclass(frozen=True)
class DashboardFilter:
    """A filter bar selection. The defaults match the dashboard's initial view."""

    weeks: int = DEFAULT_PERIOD
    channel: str = ALL_CHANNELS

    def select(self, pairs: DataFrame, today: date) -> DataFrame:
        if self.channel != ALL_CHANNELS:
            pairs = pairs.where(F.col("source") == CHANNELS[self.channel])
        return filter_to_period(pairs, today, self.weeks)


def aggregate_pairs(pairs: DataFrame, *keys: str) -> DataFrame:
    """Aggregate pairs by `keys` into feedback counts, sentiment counts and confidence totals.

    Grouping by week, source and topic supports every widget except the word cloud.
    """
    return pairs.groupBy(*keys).agg(
        F.count("*").alias("feedback_count"),
        *map(sentiment_count, SENTIMENTS),
        exact_sum("topic_confidence").alias("confidence_sum"),
        F.count("topic_confidence").alias("confidence_count"),
    )


def count_pairs_per_item(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Join each feedback item to its pair count, for widgets that need no other result data.

    Results are aggregated before the join. Repeated IDs compress so well that Spark, which detects
    skew by size in bytes, would miss a hot key.
    """
    counts = result_counts(results).withColumnRenamed("result_count", "feedback_count")
    return feedback.join(counts, "feedback_id")


def count_negative_keywords(pairs: DataFrame, *keys: str) -> DataFrame:
    """Count the occurrences of each keyword in negative pairs, grouped by `keys`."""
    return (
        explode_keywords(filter_negative(pairs))
        .groupBy(*keys, "keyword")
        .agg(F.count("*").alias("frequency"))
    )


def filter_combinations(spark: SparkSession) -> DataFrame:
    """Return every combination of period and channel."""
    combinations = [
        {"weeks": weeks, "channel": channel}
        for weeks in PERIODS
        for channel in (ALL_CHANNELS, *CHANNELS)
    ]
    return create_local_df(
        spark, combinations, StructType.fromDDL("weeks int, channel string")
    )


def expand_by_filter(weekly_df: DataFrame, today: date) -> DataFrame:
    """Replicate each row for every filter combination matching its `week_start` and `source`."""
    source_channel = lookup(
        "source", {source: channel for channel, source in CHANNELS.items()}
    )
    days_back = F.datediff(F.lit(monday_of(today)), "week_start")
    return (
        weekly_df.withColumn("weeks", F.explode(F.lit(list(PERIODS))))
        .where(days_back.between(1, F.col("weeks") * 7))
        .withColumn("channel", F.explode(F.array(F.lit(ALL_CHANNELS), source_channel)))
        .where("channel IS NOT NULL")
    )


def kpi_cards(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute volume, positive and negative rates, mean confidence and the top complaint topic."""
    total = F.sum("feedback_count")
    return (
        sum_aggregates(aggregates, *by, "topic_label")
        .groupBy(*by)
        .agg(
            F.zeroifnull(total).alias("total_feedback"),
            percentage(F.sum("positive_count"), total, 1).alias("positive_pct"),
            percentage(F.sum("negative_count"), total, 1).alias("negative_pct"),
            percentage(F.sum("confidence_sum"), F.sum("confidence_count"), 1).alias(
                "avg_confidence_pct"
            ),
            most_common_label("topic_label", "negative_count").alias("top_pain_point"),
            F.zeroifnull(F.max("negative_count")).alias("pain_mentions"),
        )
    )


def trend_series(
    aggregates: DataFrame,
    sentiments: Sequence[str] = SENTIMENTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the weekly share of each of `sentiments`. Omitting one does not affect the others."""
    shares = [
        percentage(f"{name}_count", "feedback_count", 1).alias(name)
        for name in SENTIMENTS
    ]
    keys = [*by, "week_start"]
    return (
        sum_aggregates(aggregates, *keys)
        .select(*keys, F.col("feedback_count").alias("total_feedback"), *shares)
        .unpivot([*keys, "total_feedback"], list(SENTIMENTS), "sentiment", "pct")
        .where(F.col("sentiment").isin(list(sentiments)))
        .select(*keys, "sentiment", "total_feedback", "pct")
    )


def rolling_net_sentiment(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute weekly net sentiment scores and the four-week moving average of `weekly_score`.

    `net_score` is (positive - negative) / total and ranges from -1 to 1. The chart plots
    `weekly_score`, which is 2 * `net_score` - 1 and therefore ranges from -3 to 1.
    """
    net_count = F.col("positive_count") - F.col("negative_count")
    total = F.col("feedback_count")
    return (
        sum_aggregates(aggregates, *by, "week_start")
        .select(
            *by,
            "week_start",
            mean_from_totals(net_count, total).alias("net_score"),
            mean_from_totals(2 * net_count - total, total).alias("weekly_score"),
        )
        .withColumn("rolling_score", moving_average("weekly_score", *by))
    )


def topic_table(aggregates: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each topic's volume, mean confidence and dominant sentiment.

    Ties resolve to the more negative sentiment.
    """
    dominant_sentiment = F.expr(
        """CASE greatest(positive_count, neutral_count, negative_count)
               WHEN negative_count THEN 'negative'
               WHEN neutral_count THEN 'neutral'
               ELSE 'positive'
           END"""
    )
    return sum_aggregates(aggregates, *by, "topic_label").select(
        *by,
        "topic_label",
        "feedback_count",
        mean_from_totals(
            "confidence_sum", "confidence_count", places=2, digits=1
        ).alias("avg_confidence"),
        dominant_sentiment.alias("sentiment"),
    )


def topic_bars(aggregates: DataFrame, n: int = 7, by: Sequence[str] = ()) -> DataFrame:
    """Return the top `n` topics by volume, with their rank and dominant sentiment."""
    order_by = [F.desc("feedback_count"), "topic_label"]
    ranked_df = top_n_per_group(
        topic_table(aggregates, by), by, order_by, n, "topic_rank"
    )
    return ranked_df.select(
        *by, "topic_label", "topic_rank", "feedback_count", "sentiment"
    )


def keyword_cloud(
    frequencies: DataFrame, n: int = 20, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top `n` keywords by frequency, with their rank and display size.

    `frequencies` must have one row per `by` group and keyword.
    """
    ranked_df = top_n_per_group(
        frequencies, by, [F.desc("frequency"), "keyword"], n, "keyword_rank"
    )
    size = label_by_threshold(F.col("keyword_rank"), CLOUD_SIZES, otherwise="xl")
    return ranked_df.select(
        *by, "keyword", "keyword_rank", "frequency", size.alias("size")
    )


def kpi_deltas(
    aggregates: DataFrame, today: date, periods: Sequence[int] = PERIODS
) -> DataFrame:
    """Compute the KPI card deltas for each period, in percentage points.

    The positive rate is compared with the previous period's, and the current week's negative rate
    with last week's, so `aggregates` must cover all of those weeks. A delta is null if either side
    of the comparison has no feedback.
    """
    weeks_back = F.datediff(F.lit(monday_of(today)), "week_start") / 7

    def compute_rate(sentiment: str, week_offset: int, weeks: int) -> Column:
        filter_clause = f"FILTER (WHERE weeks_back BETWEEN {week_offset} AND {week_offset + weeks - 1})"
        numerator = f"100 * sum({sentiment}_count) {filter_clause}"
        denominator = f"sum(feedback_count) {filter_clause}"
        return safe_divide(F.expr(numerator), F.expr(denominator))

    def compute_delta(sentiment: str, week_offset: int, weeks: int) -> Column:
        change = compute_rate(sentiment, week_offset, weeks) - compute_rate(
            sentiment, week_offset + weeks, weeks
        )
        return round_to_decimal(change, places=1, digits=3).alias(f"{sentiment}_delta")

    negative_delta = compute_delta("negative", week_offset=0, weeks=1)
    period_structs = [
        F.struct(
            F.lit(weeks).alias("weeks"),
            compute_delta("positive", week_offset=1, weeks=weeks),
            negative_delta,
        )
        for weeks in periods
    ]
    deltas_df = aggregates.withColumn("weeks_back", weeks_back).agg(
        F.array(*period_structs).alias("rows")
    )
    return deltas_df.select(F.inline("rows"))


def filter_to_kpi_weeks(pairs: DataFrame, today: date) -> DataFrame:
    """Filter to the weeks `kpi_deltas` needs: the current week plus twice the longest period."""
    return filter_to_period(pairs, today + timedelta(weeks=1), 2 * max(PERIODS) + 1)


def source_share(aggregates: DataFrame) -> DataFrame:
    """Compute each source label's share of feedback as an integer percentage, for the donut chart."""
    source_label = F.coalesce(
        lookup("source", SOURCE_LABELS), F.lit(OTHER_SOURCES_LABEL)
    )
    total_feedback = F.sum("feedback_count").over(Window.partitionBy())
    return (
        aggregates.groupBy(source_label.alias("source_name"))
        .agg(F.sum("feedback_count").alias("feedback_count"))
        .withColumn(
            "pct", percentage("feedback_count", total_feedback, places=0).cast("int")
        )
    )


def alert_feed(aggregates: DataFrame, today: date) -> DataFrame:
    """Return this week's rising topics, with labels such as `05 May–11 May` and `+31%`.

    A topic's previous week with data may be arbitrarily far back, so `aggregates` must cover the
    full history.
    """
    current_week_start = monday_of(today)
    weekly_counts = sum_aggregates(
        aggregates.where(F.col("week_start") <= current_week_start),
        "week_start",
        "topic_label",
    )
    date_labels = [
        F.date_format(F.date_add("week_start", offset), "dd MMM") for offset in (0, 6)
    ]
    pct_increase = percent_change("current_count", "previous_count", places=0)
    return (
        week_over_week(
            weekly_counts.withColumnRenamed("feedback_count", "current_count")
        )
        .where(
            (F.col("week_start") == current_week_start)
            & F.expr("current_count > previous_count")
        )
        .orderBy(F.desc_nulls_last("pct_change"), "topic_label")
        .select(
            "topic_label",
            F.concat_ws("–", *date_labels).alias("week_label"),
            F.concat(F.lit("+"), pct_increase.cast("string"), F.lit("%")).alias(
                "delta_label"
            ),
            "severity",
            "current_count",
            "previous_count",
        )
    )


def sum_aggregates(aggregates: DataFrame, *keys: str) -> DataFrame:
    """Roll up `aggregates` by `keys`, summing every `_count` and `_sum` column."""
    metric_cols = [
        name for name in aggregates.columns if name.endswith(("_count", "_sum"))
    ]
    return aggregates.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in metric_cols)
    )
