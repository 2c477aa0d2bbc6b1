"""Approximate aggregations over the full complaint history, using fixed-size sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.plans.common import filter_dated, explode_keywords, filter_negative

# HyperLogLog sketches of 2^13 buckets take 4 KB and have a standard error of about 1.1%.
REACH_SKETCH_BITS = 13


def approx_frequent_keywords(
    results: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Estimate which keywords account for at least `min_share` of occurrences in negative results.

    Runs in a single pass without shuffling the vocabulary: each task keeps a frequent-items sketch.
    With M counters, the sketch's error is at most 3.5 / M of the total. M is chosen to keep the
    error within half of `tolerance`, so every keyword that reaches `min_share` is reported, and
    none with a share below `min_share - tolerance`.
    """
    num_counters = math.ceil(3.5 / (tolerance / 2))
    max_keywords = math.ceil(1 / (min_share - tolerance))
    return (
        explode_keywords(filter_negative(results))
        .agg(
            F.expr(f"approx_top_k(keyword, {max_keywords}, {num_counters}) AS top"),
            F.count("*").alias("total_occurrences"),
        )
        .select(F.inline("top").alias("keyword", "est_frequency"), "total_occurrences")
        .where(
            F.col("est_frequency")
            >= F.col("total_occurrences") * (min_share - tolerance / 2)
        )
    )


def complaint_reach(pairs: DataFrame) -> DataFrame:
    """Estimate the number of distinct customers and products in each topic's dated complaints.

    Returns one row per topic and week, plus a rollup row per topic with a null week. The rollup
    merges the weekly sketches instead of rescanning the pairs.
    """
    customer_hash = F.when(F.isnotnull("author"), F.xxhash64("source", "author"))
    product_hash = F.when(F.isnotnull("product_name"), F.xxhash64("product_name"))
    weekly_sketches = (
        filter_dated(filter_negative(pairs))
        .groupBy("topic_label", "week_start")
        .agg(
            F.count("*").alias("negative_count"),
            F.hll_sketch_agg(customer_hash, REACH_SKETCH_BITS).alias("customers"),
            F.hll_sketch_agg(product_hash, REACH_SKETCH_BITS).alias("products"),
        )
    )
    return (
        weekly_sketches.withColumn(
            "week_start", F.explode(F.array("week_start", F.lit(None)))
        )
        .groupBy("topic_label", "week_start")
        .agg(
            F.sum("negative_count").alias("negative_count"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("est_authors"),
            F.hll_sketch_estimate(F.hll_union_agg("products")).alias("est_products"),
        )
    )
