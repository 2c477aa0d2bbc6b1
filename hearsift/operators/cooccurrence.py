"""Find the most frequently co-occurring item for each item in an array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import most_common_label
from hearsift.operators.execution import (
    target_partition_count,
    checkpoint_eagerly,
    checkpoint_with_metric,
)
from hearsift.operators.joins import broadcast_if_small
from hearsift.operators.ranking import top_n_per_group

# Only lists up to this length are exploded into all item pairs.
MAX_PAIRED_LENGTH = 32

# A long list's item families are paired in blocks of this size to spread one list across tasks.
FAMILIES_PER_BLOCK = 256


def top_cooccurring_items(
    rows: DataFrame, items: Column, max_paired_length: int = MAX_PAIRED_LENGTH
) -> DataFrame:
    """Return one (item, row_count, companion) row for each item in the array column `items`.

    `companion` is the item that co-occurs in the most rows, with ties broken by ascending code point
    order. It is null if the item never co-occurs with another. Identical lists are deduplicated and
    weighted by count. No list is truncated: long ones are handled without generating item pairs.
    """
    is_long = F.size("items") > max_paired_length
    item_set = F.sort_array(F.array_distinct(items)).alias("items")
    weighted_lists, num_long_lists = checkpoint_with_metric(
        rows.groupBy(item_set).agg(F.count("*").alias("weight")), F.count_if(is_long)
    )
    # Each item is also paired with itself, which gives its row count.
    pair_counts = (
        weighted_lists.where(~is_long)
        .withColumn("item", F.explode("items"))
        .select("item", F.explode("items").alias("other"), "weight")
        .groupBy("item", "other")
        .agg(F.sum("weight").alias("shared"))
    )
    if num_long_lists:
        pair_counts = _add_long_list_cooccurrences(
            pair_counts, weighted_lists.where(is_long)
        )
    return (
        pair_counts.withColumn(
            "shared_with_other", F.expr("if(other != item, shared, 0)")
        )
        .groupBy("item")
        .agg(
            F.max("shared").alias("row_count"),
            most_common_label("other", "shared_with_other").alias("companion"),
        )
    )


def _add_long_list_cooccurrences(
    pair_counts: DataFrame, long_lists: DataFrame
) -> DataFrame:
    """Add the co-occurrences in `long_lists` that can affect the result to short-list `pair_counts`.

    Items that appear in exactly the same long lists form a *family* (an equivalence class), and the
    long-list co-occurrence count of two items depends only on their families. Families are therefore
    paired instead of items, and a million-item list that overlaps no other long list is one family.
    An item's companion is then either an item it co-occurs with in a short list, or its top match
    based on long lists alone.
    """
    list_items = long_lists.selectExpr(
        "sha2(to_json(items), 256) AS list", "weight", "items"
    ).select("list", "weight", F.explode("items").alias("item"))
    # The family key XORs 120 bits of each list's digest, which avoids collecting the digests.
    key_parts = [
        F.expr(f"bit_xor(bigint(conv(substr(list, {pos}, 15), 16, 10)))")
        for pos in (1, 16)
    ]
    families = checkpoint_eagerly(
        list_items.groupBy("item").agg(F.array(*key_parts).alias("family"))
    )

    # Only a family's first item can be the top match for others, and its second for the first.
    representatives = top_n_per_group(families, ["family"], ["item"], 2, "place")
    memberships = list_items.join(representatives.where("place = 1"), "item")
    family_pair_counts = checkpoint_eagerly(_shared_list_weights(memberships))

    other_families = families.toDF("other", "other_family")
    combined_counts = (
        pair_counts.join(families, "item", "left")
        .join(other_families, "other", "left")
        .join(family_pair_counts, ["family", "other_family"], "left")
        .selectExpr("item", "other", "shared + coalesce(shared_long, 0) AS shared")
    )
    candidates = family_pair_counts.join(
        representatives.toDF("other", "other_family", "place"), "other_family"
    )
    top_matches = top_n_per_group(
        candidates, ["family"], [F.desc("shared_long"), "other"], 2, "rank"
    )
    self_pairs = family_pair_counts.where("family = other_family")
    return combined_counts.union(
        families.join(top_matches, "family").select("item", "other", "shared_long")
    ).union(families.join(self_pairs, "family").select("item", "item", "shared_long"))


def _shared_list_weights(memberships: DataFrame) -> DataFrame:
    """Sum the weights of the lists shared by each pair of families, using a tiled self-join."""
    num_blocks = F.ceil(F.count("*") / FAMILIES_PER_BLOCK).alias("blocks")
    left_df = memberships.join(
        broadcast_if_small(memberships.groupBy("list").agg(num_blocks)), "list"
    ).select(
        "list",
        "family",
        "weight",
        F.pmod(F.xxhash64("family"), "blocks").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other_block"),
    )
    right_df = left_df.drop("weight").toDF(
        "list", "other_family", "other_block", "block"
    )
    # Tiles have small inputs but large outputs, so their partitions must not be coalesced by size.
    join_keys = ["list", "block", "other_block"]
    num_partitions = target_partition_count(memberships.sparkSession)
    return (
        left_df.repartition(num_partitions, *join_keys)
        .join(
            right_df.repartition(num_partitions, *join_keys).hint("shuffle_hash"),
            join_keys,
        )
        .groupBy("family", "other_family")
        .agg(F.sum("weight").alias("shared_long"))
    )
