"""Group near-duplicate documents, deduplicate them, and list similar pairs.

All three operators process full texts of any length, treat the similarity threshold as inclusive,
and return an empty result for empty input. A text that is null or has no words has an empty shingle
set and matches nothing. Each row is a separate document, even if its integer id is duplicated or
null. Columns other than the id and text do not affect matching, regardless of their names.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearsift.llm.components import with_components
from hearsift.llm.jaccard.candidates import find_similarity_edges
from hearsift.llm.jaccard.prefixes import build_shingle_sets
from hearsift.llm.jaccard.settings import JoinSettings
from hearsift.llm.storage import releasing_shuffles
from hearsift.operators.joins import salted_join
from hearsift.operators.ranking import first_per_key


def near_duplicate_groups(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, `n_shingles`, `set_id`, `component_id` and `component_size`.

    `set_id` is the smallest id among documents with the same shingle set. `component_id` is the
    smallest id in the document's connected component, and `component_size` is the number of
    documents in that component, including this one. Null ids sort last.
    """
    sets = _shingle_documents(docs, settings, id_col, text_col)
    distinct_sets = _with_components(sets, settings)
    components = distinct_sets.groupBy("component").agg(
        F.min("set_id").alias("component_id"), F.sum("copies").alias("component_size")
    )
    # Salt the joins: much of a corpus may be in one component, or even be copies of one text.
    skew_join = partial(salted_join, spread_by="node", most_per_key=sets.count())
    labelled_sets = skew_join(distinct_sets, components, "component").drop("node")
    return skew_join(sets, labelled_sets, "fingerprint").select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        "set_id",
        "component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, unchanged.

    Null ids sort last. If several rows have the same id and text, only one is kept.
    """
    sets = _shingle_documents(docs, settings, id_col, text_col)
    min_key = F.min("first_row").dropFields("lacks_id").alias("key")
    retained_keys = _with_components(sets, settings).groupBy("component").agg(min_key)
    join_key = F.struct(
        docs[id_col].cast("long").alias("id"),
        F.xxhash64(docs[text_col].cast("string")).alias("text_hash"),
    )
    keyed_docs = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return (
        first_per_key(keyed_docs, ["key"], ["key"])
        .join(retained_keys, "key")
        .select("row.*")
    )


def similar_pairs(
    docs: DataFrame,
    settings: JoinSettings = JoinSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each similar pair of distinct sets once, as `left_id`, `right_id` and `similarity`.

    The ids are `set_id` values from `near_duplicate_groups`, the smaller one first. A group of n
    near-duplicates has up to n * (n - 1) / 2 pairs, so prefer groups unless you need the pairs.
    """
    sets = _shingle_documents(docs, settings, id_col, text_col)
    set_ids = _deduplicate_sets(sets).select("node", "set_id")
    return (
        find_similarity_edges(sets, settings, spanning=False)
        .join(set_ids.toDF("left", "one"), "left")
        .join(set_ids.toDF("right", "other"), "right")
        .select(F.array_sort(F.array("one", "other")).alias("ids"), "similarity")
        .selectExpr("ids[0] AS left_id", "ids[1] AS right_id", "similarity")
    )


def _shingle_documents(
    docs: DataFrame, settings: JoinSettings, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(docs[id_col].cast("long"), docs[text_col].cast("string"))
    return build_shingle_sets(texts.toDF("id", "text"), settings)


def _deduplicate_sets(sets: DataFrame) -> DataFrame:
    sort_key = F.struct(F.isnull("id").alias("lacks_id"), "id", "text_hash")
    return sets.groupBy("fingerprint").agg(
        F.min("node").alias("node"),
        F.min("id").alias("set_id"),
        F.count("*").alias("copies"),
        F.min(sort_key).alias("first_row"),
    )


def _with_components(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    with releasing_shuffles(sets.sparkSession):
        edges = find_similarity_edges(sets, settings, spanning=True)
        return with_components(_deduplicate_sets(sets), edges)
