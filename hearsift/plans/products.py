"""Reports per product.

Feedback can be heavily skewed towards one product. Every report therefore aggregates first, using
Spark's partial aggregation before the shuffle, and ranks or compares only the aggregates.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import (
    most_common_label,
    exact_sum,
    mean,
    mean_from_totals,
    percentage,
    round_to_decimal,
)
from hearsift.functions.dates import month_start
from hearsift.operators.execution import checkpoint_eagerly
from hearsift.operators.ranking import top_n_per_group
from hearsift.plans.common import (
    MIN_COMPLAINT_KEYWORD_LENGTH,
    MIN_PRODUCT_REVIEWS,
    filter_dated,
    sentiment_count,
    weekly_window,
)


def _filter_has_product(df: DataFrame) -> DataFrame:
    return df.where("product_name IS NOT NULL")


def worst_products(
    pairs: DataFrame, top_n: int = 20, min_reviews: int = MIN_PRODUCT_REVIEWS
) -> DataFrame:
    """Return the products with the lowest mean score among those with at least `min_reviews`."""
    return (
        _filter_has_product(pairs)
        .groupBy("product_name")
        .agg(
            F.count("*").alias("review_count"),
            mean("rating", places=2, digits=1).alias("avg_star_rating"),
            mean("sentiment_score").alias("avg_ai_sentiment"),
            sentiment_count("positive"),
            sentiment_count("negative"),
        )
        .where(F.col("review_count") >= min_reviews)
        .orderBy(F.asc_nulls_last("avg_ai_sentiment"), "product_name")
        .limit(top_n)
    )


def monthly_scorecard(pairs: DataFrame) -> DataFrame:
    """Aggregate volume, rating, score, negative share and top complaint per product and month.

    `negative_delta` is the change in negative share from the product's previous month with data.
    """
    by_complaint = (
        _filter_has_product(filter_dated(pairs))
        .groupBy(
            "product_name",
            month_start("feedback_date").alias("month_start"),
            F.expr("if(sentiment = 'negative', topic_label, NULL) AS complaint"),
        )
        .agg(
            F.count("*").alias("reviews"),
            sentiment_count("negative"),
            exact_sum("rating").alias("rating_sum"),
            F.count("rating").alias("ratings"),
            exact_sum("sentiment_score").alias("score_sum"),
            F.count("sentiment_score").alias("scores"),
        )
    )
    # Each product now has only one row per month and topic, so a single shuffle by product can
    # serve both the monthly aggregation and the month-over-month window.
    monthly = (
        by_complaint.repartition("product_name")
        .groupBy("product_name", "month_start")
        .agg(
            F.sum("reviews").alias("review_count"),
            mean_from_totals(F.sum("rating_sum"), F.sum("ratings"), 2, digits=1).alias(
                "avg_star_rating"
            ),
            mean_from_totals(F.sum("score_sum"), F.sum("scores")).alias(
                "avg_ai_sentiment"
            ),
            percentage(F.sum("negative_count"), F.sum("reviews")).alias("negative_pct"),
            most_common_label("complaint", "negative_count").alias("top_complaint"),
        )
    )
    previous_pct = F.lag("negative_pct").over(
        Window.partitionBy("product_name").orderBy("month_start")
    )
    delta = round_to_decimal(F.col("negative_pct") - previous_pct, places=2, digits=3)
    return monthly.select(
        *monthly.columns[:-1], delta.alias("negative_delta"), "top_complaint"
    )


def complaint_keywords(
    pairs: DataFrame, top_n: int = 5, min_reviews: int = MIN_PRODUCT_REVIEWS
) -> DataFrame:
    """Return the top keywords in negative feedback for each product with at least `min_reviews`."""
    # Append a null sentinel keyword to each row. Its frequency is the product's review count and
    # it ranks first, so a single scan gives both review counts and keyword counts.
    negative_keywords = F.expr(
        f"""if(sentiment = 'negative' AND extracted_keywords IS NOT NULL,
               filter(extracted_keywords, k -> length(k) >= {MIN_COMPLAINT_KEYWORD_LENGTH}),
               array())"""
    )
    keyword = F.explode(F.array_append(negative_keywords, F.lit(None).cast("string")))
    counts = (
        _filter_has_product(pairs)
        .select("product_name", keyword.alias("keyword"))
        .groupBy("product_name", "keyword")
        .agg(F.count("*").alias("frequency"))
    )
    order_by = [F.isnotnull("keyword"), F.desc("frequency"), "keyword"]
    review_count = F.max(F.when(F.isnull("keyword"), F.col("frequency")))
    return (
        top_n_per_group(counts, ["product_name"], order_by, top_n + 1, "place")
        .withColumn("reviews", review_count.over(Window.partitionBy("product_name")))
        .where(F.isnotnull("keyword") & (F.col("reviews") >= min_reviews))
        .selectExpr("product_name", "place - 1 AS keyword_rank", "keyword", "frequency")
    )


def top_spike_contributors(pairs: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the products that contributed most to each weekly increase in a topic's volume."""
    counts = checkpoint_eagerly(
        filter_dated(pairs)
        .groupBy("topic_label", "week_start", "product_name")
        .agg(F.count("*").alias("current_count"))
    )
    topic_window = weekly_window("topic_label")
    spikes = (
        counts.groupBy("topic_label", "week_start")
        .agg(F.sum("current_count").alias("total"))
        .select(
            "topic_label",
            "week_start",
            F.lag("week_start").over(topic_window).alias("compared_week"),
            (F.col("total") > F.lag("total").over(topic_window)).alias("rose"),
        )
        .where("rose")
    )
    last_seen = F.lag(F.struct("week_start", "current_count"))
    increases = (
        _filter_has_product(counts)
        .withColumn(
            "last_seen", last_seen.over(weekly_window("topic_label", "product_name"))
        )
        .join(spikes, ["topic_label", "week_start"])
        .withColumn(
            "previous_count",
            F.expr(
                "if(last_seen.week_start = compared_week, last_seen.current_count, 0)"
            ),
        )
        .where("current_count > previous_count")
    )
    order_by = [F.col("previous_count") - F.col("current_count"), "product_name"]
    ranked = top_n_per_group(
        increases, ["week_start", "topic_label"], order_by, top_n, "driver_rank"
    )
    return ranked.select(
        "week_start",
        "topic_label",
        "driver_rank",
        "product_name",
        "current_count",
        "previous_count",
    )
