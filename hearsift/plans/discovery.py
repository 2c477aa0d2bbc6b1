"""Discover recurring subjects in customer feedback that the topic list does not cover."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.functions.dates import utc_day, week_start
from hearsift.operators.execution import checkpoint_with_metric
from hearsift.operators.forests import resolve_roots
from hearsift.operators.joins import broadcast_if_small
from hearsift.operators.ranking import first_per_key, top_n_per_group
from hearsift.plans.common import latest_results
from hearsift.vocabulary import CATCH_ALL_TOPICS

# English function words and opinion words to skip before a subject phrase.
LEADING_STOP_WORDS = frozenset("""
    a about after again all already also always an and any as at because before but by can cannot
    could did do does even every far for from had has have he her here his honestly how i if in its
    just me more most much my never no not now of on once one only or our out please really say she
    should so some still than that the their them then there these they this those to too very we
    what when which while why will with would yet you your
    amazing average awful bad best better disappointed excellent fine general good great happy hate
    like love nice okay overall perfect poor terrible thanks whole wonderful worse worst
    """.split())

# Linking verbs and generic nouns that terminate a subject phrase.
FILLER_WORDS = frozenset("""
    am are be been is was were
    anything everything it nothing something
    day evening month morning season week year
    experience item product purchase quality service stuff thing things time value visit way
    """.split())

# A subject phrase begins at the start of a clause or after one of these words.
PHRASE_MARKERS = (
    "the this that these those my our your their its every about with".split()
)

MAX_DISPLAY_TERMS = 12

# Require at least two words per clause, since a single word is a tag or a code.
_CLAUSE_START = r"(?:\A|[.!?,;:(\n])[^\p{L}.!?,;:(\n]*+(?=[\p{L}'’]++ ++\p{L})"

# Minimum co-occurrence rate and lift for linking a term to a more frequent term.
_MIN_OVERLAP, _MIN_ATTRACTION = 0.3, 3


def labelled_items(feedback: DataFrame, results: DataFrame) -> DataFrame:
    """Inner-join feedback to its latest topic_label and rename `feedback_id` to `item_id`."""
    labels = latest_results(results).select("feedback_id", "topic_label")
    return feedback.join(labels, "feedback_id").withColumnRenamed(
        "feedback_id", "item_id"
    )


def with_terms(
    texts: DataFrame,
    stop_words: Collection[str] = LEADING_STOP_WORDS,
    filler_words: Collection[str] = FILLER_WORDS,
) -> DataFrame:
    """Replace raw_text with `terms`, an array of its subject phrases and their first words.

    A subject phrase is the first one or two words of a clause or after one of the `PHRASE_MARKERS`,
    skipping leading `stop_words`. The predicate, such as "is a nuisance", yields no term.
    """
    skip_pattern = (
        rf"(?:{'|'.join(sorted(stop_words))}|\p{{L}}++['’]\p{{L}}++)(?!\p{{LD}})"
    )
    filler_pattern = rf"(?:{'|'.join(sorted(filler_words))})(?!\p{{LD}})"
    word_pattern = rf"(?!{skip_pattern}|{filler_pattern})\p{{L}}{{3,}}+(?!\p{{LD}})"
    marker_pattern = rf"(?<!\p{{LD}})(?:{'|'.join(PHRASE_MARKERS)}) ++"
    pattern = rf"(?:{_CLAUSE_START}|{marker_pattern})(?:{skip_pattern} ++)*+({word_pattern}(?: {word_pattern})?)"
    phrases = F.regexp_extract_all(F.lower("raw_text"), F.lit(pattern), 1)
    with_first_words = F.transform(
        phrases, lambda p: F.array(p, F.substring_index(p, " ", 1))
    )
    return texts.withColumn(
        "terms", F.array_distinct(F.flatten(with_first_words))
    ).drop("raw_text")


def topic_candidates(
    items: DataFrame,
    min_share: float = 0.002,
    min_lift: float = 3,
    min_z_score: float = 3.5,
) -> DataFrame:
    """Return candidate topics for labelled items from `with_terms`, by descending lift.

    An item is *unfiled* if it has a catch-all topic. A term's *lift* is its rate in unfiled items
    divided by its rate in filed items. A term qualifies if it occurs in at least `min_share` of the
    unfiled items, which filters out rare noise at any data size, and its lift exceeds `min_lift` by
    `min_z_score` standard errors. Co-occurring terms form one subject, named after the most frequent.

    All metrics except `filed_count` describe a subject's unfiled items. Undated items fall back to
    their ingestion week.
    """
    is_unfiled = F.col("topic_label").isin(*CATCH_ALL_TOPICS)
    week = week_start(F.coalesce("feedback_date", utc_day("ingested_at")))
    items, (total_unfiled, total_filed) = checkpoint_with_metric(
        items.select(
            "item_id", "terms", is_unfiled.alias("is_unfiled"), week.alias("week")
        ).select("*", F.monotonically_increasing_id().alias("row")),
        F.array(*_count_aggregates()),
    )
    mentions = items.withColumn("term", F.explode("terms")).drop("terms")

    # Expected unfiled share of a term's items when its lift equals `min_lift`. The cap lets terms
    # still qualify when very few items are filed.
    expected = min(
        min_lift
        * (total_unfiled + 1)
        / (min_lift * (total_unfiled + 1) + total_filed + 1),
        0.8,
    )
    unfiled = F.col("feedback_count")
    filed = F.col("filed_count")
    z_score = (unfiled - (unfiled + filed) * expected) / F.sqrt(
        (unfiled + filed) * expected * (1 - expected)
    )
    terms = broadcast_if_small(
        mentions.groupBy("term")
        .agg(*_count_aggregates())
        .where((unfiled >= min_share * total_unfiled) & (z_score >= min_z_score))
        .where(unfiled * float(total_filed) >= filed * float(min_lift * total_unfiled))
        .select("term", unfiled.alias("term_count"))
    )
    mentions = mentions.join(terms, "term")
    subjects = broadcast_if_small(
        _assign_subjects(terms, mentions.where("is_unfiled"), total_unfiled)
    )

    unfiled_week = F.when(F.col("is_unfiled"), F.col("week"))
    subject_metrics = (
        mentions.join(subjects.drop("term_count"), "term")
        .select("subject", "row", "item_id", "is_unfiled", "week")
        .distinct()
        .groupBy("subject")
        .agg(
            *_count_aggregates(),
            F.count_distinct(unfiled_week).alias("weeks_seen"),
            F.min(unfiled_week).alias("first_week"),
            F.max(unfiled_week).alias("last_week"),
            F.expr("max(item_id) FILTER (WHERE is_unfiled) AS example_id"),
        )
    )
    lift = F.round(
        (unfiled / (total_unfiled + 1)) / ((filed + 1) / (total_filed + 1)), 1
    )
    return (
        subject_metrics.join(_top_terms_per_subject(subjects), "subject")
        .select("subject", "terms", lift.alias("lift"), *subject_metrics.columns[1:])
        .orderBy(F.desc("lift"), "subject")
    )


def _count_aggregates() -> list[Column]:
    is_unfiled = F.col("is_unfiled")
    return [
        F.count_if(is_unfiled).alias("feedback_count"),
        F.count_if(~is_unfiled).alias("filed_count"),
    ]


def _assign_subjects(
    terms: DataFrame, mentions: DataFrame, total_unfiled: int
) -> DataFrame:
    """Link terms to more frequent co-occurring terms and use each term's root as its `subject`."""
    row_terms = mentions.select("row", "term", "term_count")
    overlap = F.col("count") / F.col("term_count")
    meets_min_lift = overlap * total_unfiled >= _MIN_ATTRACTION * F.col("other_count")
    cooccurrences = (
        row_terms.join(row_terms.toDF("row", "other", "other_count"), "row")
        .where("other_count > term_count OR other_count = term_count AND other < term")
        .groupBy("term", "term_count", "other", "other_count")
        .count()
        .where((overlap == 1) | (overlap >= _MIN_OVERLAP) & meets_min_lift)
    )
    best_matches = first_per_key(cooccurrences, ["term"], [F.desc("count"), "other"])
    linked = terms.join(best_matches.select("term", "other"), "term", "left")
    parents = linked.select(
        "term", "term_count", F.coalesce("other", "term").alias("subject")
    )
    return resolve_roots(parents, "term", "subject")


def _top_terms_per_subject(subjects: DataFrame) -> DataFrame:
    """Return each subject's most frequent `terms` as a comma-separated string."""
    top_terms = top_n_per_group(
        subjects, ["subject"], [F.desc("term_count"), "term"], MAX_DISPLAY_TERMS, "n"
    )
    sorted_terms = F.sort_array(F.collect_list(F.struct("n", "term")))["term"]
    return top_terms.groupBy("subject").agg(
        F.array_join(sorted_terms, ", ").alias("terms")
    )
