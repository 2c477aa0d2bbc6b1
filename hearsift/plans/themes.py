"""Cluster the keywords of negative feedback into themes by co-occurrence."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import most_common_label
from hearsift.operators.cooccurrence import top_cooccurring_items
from hearsift.operators.execution import checkpoint_with_metric
from hearsift.operators.forests import resolve_roots
from hearsift.operators.joins import salted_join
from hearsift.plans.common import MIN_KEYWORD_LENGTH, filter_negative


def keyword_themes(results: DataFrame) -> DataFrame:
    """Return each keyword with its partner, theme and theme size.

    A keyword's partner is the keyword it co-occurs with most often. A theme is a connected
    component of the keyword-partner graph, named after its most frequent keyword.
    """
    partners, keyword_count = checkpoint_with_metric(
        keyword_partners(results), F.count("*")
    )
    # Salt against skew: a very frequent keyword is the partner and theme root of most others.
    skew_join = partial(salted_join, spread_by="keyword", most_per_key=keyword_count)

    # Co-occurrence is symmetric and ties are broken consistently, so every partner chain ends in a
    # two-node cycle, never a longer one. Removing one edge from each cycle leaves a forest.
    partner_lookup = partners.selectExpr(
        "keyword AS partner", "partner AS partner_of_partner"
    )
    linked = skew_join(partners.where("partner IS NOT NULL"), partner_lookup, "partner")
    parent = F.expr(
        "if(partner_of_partner = keyword, least(keyword, partner), partner)"
    )
    members = resolve_roots(
        linked.select(*partners.columns, parent.alias("root")), "keyword", "root"
    )

    themes = members.groupBy("root").agg(
        most_common_label("keyword", "result_count").alias("theme"),
        F.count("*").alias("theme_size"),
    )
    singletons = partners.where("partner IS NULL").selectExpr(
        "*", "keyword AS theme", "1L AS theme_size"
    )
    return singletons.unionByName(skew_join(members, themes, "root").drop("root"))


def keyword_partners(results: DataFrame) -> DataFrame:
    """Return each keyword in negative results with its result count and its partner, if any."""
    valid_keywords = F.filter(
        "extracted_keywords", lambda keyword: F.length(keyword) >= MIN_KEYWORD_LENGTH
    )
    return top_cooccurring_items(filter_negative(results), valid_keywords).toDF(
        "keyword", "result_count", "partner"
    )
