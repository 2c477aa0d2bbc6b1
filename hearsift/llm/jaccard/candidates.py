"""Generate similarity join candidates by blocking shingle sets, without enumerating set pairs.

Each set is assigned to the group of the most central set with which it shares a prefix shingle, so
any number of variants of one text form a single group. Two groups are a candidate pair if their
prefixes reach the minimum overlap required by their sets. Groups are split into chunks of bounded
weight, and each pair of chunks to compare is one tile. Grouping affects only cost, never results.

A set is *loose* if it has so many unique shingles that it can only match smaller sets, as is common
for templated pages. Two loose sets never match, so they are placed in separate loose groups that
are never compared with each other.

A *members* DataFrame has one row per set: the `_SET_METADATA_COLUMNS`, its `group`, and that
group's `population`, `group_weight`, `smallest` set size, number of `chunks` and most central
member, `pivot`.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.llm.jaccard.settings import JoinSettings
from hearsift.llm.jaccard.tiles import BOTH, LEFT, RIGHT, TILE_KEY, find_tile_edges
from hearsift.operators.execution import checkpoint_eagerly, checkpoint_with_metric
from hearsift.operators.joins import broadcast_if_small, salted_join
from hearsift.operators.ranking import first_per_key

# Run another pivot round only if the last settled at least this fraction of oversized-group sets.
_MIN_PROGRESS_RATIO = 0.2

_SET_METADATA_COLUMNS = ("node", "size", "reach", "weight", "centrality")

# Group kinds. A group id encodes both the kind and the group's representative node.
_KINDS = _OPEN, _LOOSE, _SETTLED = range(3)

# Joins a DataFrame with a `node` column to another on a potentially skewed key, such as the group.
_SharedKeyJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


def find_similarity_edges(
    sets: DataFrame, settings: JoinSettings, spanning: bool
) -> DataFrame:
    """Return edges (left, right, similarity) between distinct sets, keyed by their smallest node.

    Returns all edges, or with `spanning` just enough to preserve the connected components. In that
    mode, an oversized (multi-chunk) group is first compared with its pivot only. Sets that match
    the pivot are *settled*: they are already connected and need no comparison with each other, so
    n near-duplicates cost n comparisons. They are still compared with every other candidate.
    """
    matchable_sets = sets.where("matches > 0").drop("id", "text_hash", "suffix")
    distinct_sets = first_per_key(matchable_sets, ["fingerprint"], ["node"])
    skew_join = partial(
        salted_join, spread_by="node", most_per_key=matchable_sets.count()
    )
    members, oversized_set_count = _compute_group_stats(
        _assign_initial_groups(distinct_sets, skew_join), settings, skew_join
    )
    edges = []
    while spanning and oversized_set_count:
        tile_edges = find_tile_edges(
            _assign_pivot_tiles(members), sets, settings, spanning=False
        )
        pivot_edges, settled_count = checkpoint_with_metric(tile_edges, F.count("*"))
        edges.append(pivot_edges.where(F.col("left") != F.col("right")))
        made_progress = settled_count >= _MIN_PROGRESS_RATIO * oversized_set_count
        members, oversized_set_count = _compute_group_stats(
            _assign_to_pivot_groups(members, pivot_edges), settings, skew_join
        )
        if not made_progress:
            break
    group_pairs = _find_candidate_group_pairs(members, distinct_sets)
    assignments = _assign_intra_group_tiles(members).union(
        _assign_cross_group_tiles(members, group_pairs, settings, skew_join)
    )
    return reduce(
        DataFrame.union, edges, find_tile_edges(assignments, sets, settings, spanning)
    )


def _assign_initial_groups(
    distinct_sets: DataFrame, skew_join: _SharedKeyJoin
) -> DataFrame:
    """Assign an initial group to each set that shares a prefix shingle with another set."""
    postings = distinct_sets.select(
        *_SET_METADATA_COLUMNS, F.explode("prefix").alias("shingle")
    )
    leaders = (
        postings.groupBy("shingle")
        .agg(
            F.count("*").alias("sets"),
            _most_central("node", "leader"),
            F.max("centrality"),
        )
        .toDF("shingle", "sets", "leader", "lead")
        .where("sets > 1")
    )
    leader = F.max(F.struct("lead", "leader"))["leader"]
    kind = F.when(F.col("reach") < F.col("size"), _LOOSE).otherwise(_OPEN)
    return (
        skew_join(postings, leaders, "shingle")
        .groupBy(*_SET_METADATA_COLUMNS)
        .agg(_group_id(leader, kind))
    )


def _group_id(node: Column, kind: Column | int) -> Column:
    return (node * len(_KINDS) + kind).alias("group")


def _group_kind(group_col: str = "group") -> Column:
    return F.col(group_col) % len(_KINDS)


def _most_central(column: str, alias: str) -> Column:
    return F.max(F.struct("centrality", column))[column].alias(alias)


def _is_oversized_group() -> Column:
    return (F.col("chunks") > 1) & (_group_kind() == _OPEN)


def _assign_chunk(chunk_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(chunk_count_col))


def _explode_chunks(chunk_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(chunk_count_col) - 1))


def _compute_group_stats(
    grouped_sets: DataFrame, settings: JoinSettings, skew_join: _SharedKeyJoin
) -> tuple[DataFrame, int]:
    """Return the members with current group stats, and the number of sets in oversized groups."""
    grouped_sets = checkpoint_eagerly(grouped_sets)
    group_stats = broadcast_if_small(
        grouped_sets.groupBy("group").agg(
            F.count("*").alias("population"),
            F.sum("weight").alias("group_weight"),
            F.min("size").alias("smallest"),
            F.least(
                F.ceil(F.sum("weight") / settings.chunk_weight), F.count("*")
            ).alias("chunks"),
            _most_central("node", "pivot"),
        )
    )
    oversized_set_count = (
        group_stats.where(_is_oversized_group()).agg(F.sum("population")).first()[0]
    )
    return skew_join(grouped_sets, group_stats, "group"), oversized_set_count or 0


def _assign_to_pivot_groups(members: DataFrame, pivot_edges: DataFrame) -> DataFrame:
    """Reassign sets that match their pivot to a settled group keyed by that pivot."""
    reassignments = pivot_edges.select(
        "right", _group_id(F.col("left"), _SETTLED)
    ).toDF("node", "moved")
    group = F.coalesce("moved", "group").alias("group")
    return members.join(reassignments, "node", "left").select(
        *_SET_METADATA_COLUMNS, group
    )


def _find_candidate_group_pairs(
    members: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Return group pairs to compare, with the higher-weight one as `host`, the other as `guest`."""
    group_cols = ("group", "group_weight", "smallest", "chunks")
    postings = (
        members.join(distinct_sets.select("node", "matches", "prefix"), "node")
        .select(F.explode("prefix").alias("shingle"), *group_cols, "matches")
        .groupBy("shingle", *group_cols)
        .agg(F.min("matches"))
    )
    stat_names = ("weight", "smallest", "chunks", "matches")
    host_postings, guest_postings = (
        postings.toDF("shingle", role, *(f"{role}_{name}" for name in stat_names))
        for role in ("host", "guest")
    )
    min_prefix_overlap = F.min(F.least("host_matches", "guest_matches"))
    return (
        host_postings.join(guest_postings, "shingle")
        .where(
            "host_weight > guest_weight OR host_weight = guest_weight AND host > guest"
        )
        .where((_group_kind("host") != _LOOSE) | (_group_kind("guest") != _LOOSE))
        .groupBy(
            "host",
            "host_smallest",
            "host_chunks",
            "guest",
            "guest_smallest",
            "guest_weight",
        )
        .agg((F.count("*") >= min_prefix_overlap).alias("is_candidate"))
        .where("is_candidate")
    )


def _assign_to_tiles(
    df: DataFrame, group_col: str, left_chunk: Column, right_chunk: Column, side: Column
) -> DataFrame:
    """Assign sets to a group's tiles. Chunks other than the group's own have negative indices."""
    tile_key = (F.col(group_col), left_chunk.cast("long"), right_chunk.cast("long"))
    return df.select("node", *tile_key, side).toDF("node", *TILE_KEY, "side")


def _assign_pivot_tiles(members: DataFrame) -> DataFrame:
    """Pair each oversized group's pivot with every chunk of the group, including its own."""
    oversized_members = members.where(_is_oversized_group())
    pivots = oversized_members.where("node = pivot").withColumn(
        "other", _explode_chunks("chunks")
    )
    return _assign_to_tiles(
        pivots, "group", F.lit(-1), F.col("other"), F.lit(LEFT)
    ).union(
        _assign_to_tiles(
            oversized_members, "group", F.lit(-1), _assign_chunk("chunks"), F.lit(RIGHT)
        )
    )


def _assign_intra_group_tiles(members: DataFrame) -> DataFrame:
    """Assign tiles for all chunk pairs within each open group that has more than one set."""
    open_members = members.where(_group_kind() == _OPEN).where("population > 1")
    own_chunk = _assign_chunk("chunks")
    other_chunk = F.col("other")
    side = (
        F.when(own_chunk < other_chunk, LEFT)
        .when(own_chunk > other_chunk, RIGHT)
        .otherwise(BOTH)
    )
    replicated = open_members.withColumn("other", _explode_chunks("chunks"))
    return _assign_to_tiles(
        replicated,
        "group",
        F.least(own_chunk, other_chunk),
        F.greatest(own_chunk, other_chunk),
        side,
    )


def _assign_cross_group_tiles(
    members: DataFrame,
    group_pairs: DataFrame,
    settings: JoinSettings,
    skew_join: _SharedKeyJoin,
) -> DataFrame:
    """Assign tiles for candidate pairs, batching `guest` groups to reduce `host` replication."""
    group_pairs, pair_count = checkpoint_with_metric(group_pairs, F.count("*"))
    batch_stats = broadcast_if_small(
        group_pairs.groupBy("host").agg(
            F.ceil(F.sum("guest_weight") / settings.chunk_weight).alias("parties"),
            F.min("guest_smallest").alias("smallest_guest"),
        )
    )
    pairs_with_stats = broadcast_if_small(
        salted_join(group_pairs, batch_stats, "host", "guest", most_per_key=pair_count)
    )
    host_sets = skew_join(
        members.withColumnRenamed("group", "host"), batch_stats, "host"
    )
    guest_sets = skew_join(
        members.withColumnRenamed("group", "guest"), pairs_with_stats, "guest"
    )
    host_sets = host_sets.where("reach >= smallest_guest").withColumn(
        "other", _explode_chunks("parties")
    )
    guest_sets = guest_sets.where("reach >= host_smallest").withColumn(
        "other", _explode_chunks("host_chunks")
    )
    return _assign_to_tiles(
        host_sets, "host", _assign_chunk("chunks"), -1 - F.col("other"), F.lit(LEFT)
    ).union(
        _assign_to_tiles(
            guest_sets,
            "host",
            F.col("other"),
            -1 - _assign_chunk("parties"),
            F.lit(RIGHT),
        )
    )
