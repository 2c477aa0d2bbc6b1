"""Built-in model that labels text by counting matches against a manually maintained lexicon.

Terms of kind `positive` and `negative` determine the sentiment, `topic` terms determine the topic,
and `stop` terms are excluded from keywords. Negation is not handled.
"""

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearsift.enrichment.model import RESPONSE_COLUMNS
from hearsift.functions.arithmetic import mean_from_totals
from hearsift.functions.text import WORD, first_sentence, most_frequent, words
from hearsift.operators.joins import skewed_lookup_join
from hearsift.vocabulary import TOPICS

KEYWORDS_PER_TEXT = 5
MIN_KEYWORD_LENGTH = 3

# Lexicons with up to this many cues are inlined in the query plan to avoid a shuffle.
MAX_INLINE_CUES = 20_000

# Sorted so that ties between topics are broken by code point order.
_TOPICS = sorted(TOPICS)


class WordListModel:
    """Labels feedback from a table of (term, kind, topic_label), using only built-in functions."""

    def __init__(
        self,
        cue_terms: DataFrame,
        name: str = "word-list-1",
        max_inline: int = MAX_INLINE_CUES,
    ):
        self.name = name
        self._cues = _get_valid_cues(cue_terms)
        cue_rows = self._cues.limit(max_inline + 1).collect()
        self._terms: dict[str, set[str]] | None = None
        if len(cue_rows) <= max_inline:
            self._terms = defaultdict(set)
            for word, cue in cue_rows:
                self._terms[cue].add(word)

    def answer(self, feedback: DataFrame, with_text: bool = False) -> DataFrame:
        texts = feedback.select(
            "feedback_id", "raw_text", words("raw_text").alias("words")
        )
        hits = (
            self._hits_by_join(texts)
            if self._terms is None
            else self._hits_inline(texts)
        )
        passthrough_cols = ["feedback_id", "raw_text"] if with_text else ["feedback_id"]
        null_error = F.expr("CAST(NULL AS string) AS error_message")
        return _add_response_columns(hits).select(
            *passthrough_cols, *RESPONSE_COLUMNS, null_error
        )

    def _hits_inline(self, texts: DataFrame) -> DataFrame:
        """Add `positive_hits`, `negative_hits`, `topic_hits` and the keyword `candidates`."""

        def hit_count_sql(cue: str) -> str:
            terms = self._terms[cue]
            return (
                f"size(filter(cues, word -> {_word_in_terms_sql(terms)}))"
                if terms
                else "0"
            )

        scored_terms = set().union(
            *(terms for cue, terms in self._terms.items() if cue != "stop")
        )
        cues = F.expr(f"filter(words, word -> {_word_in_terms_sql(scored_terms)})")
        return texts.withColumn("cues", cues).select(
            "*",
            F.expr(f"{hit_count_sql('positive')} AS positive_hits"),
            F.expr(f"{hit_count_sql('negative')} AS negative_hits"),
            F.expr(f"array({', '.join(map(hit_count_sql, _TOPICS))}) AS topic_hits"),
            _keyword_candidates(is_stop_word=_word_in_terms_sql(self._terms["stop"])),
        )

    def _hits_by_join(self, texts: DataFrame) -> DataFrame:
        """Add the same columns as `_hits_inline` using a join, for a lexicon of any size."""

        def count_hits(cue: str) -> Column:
            return F.count_if(F.col("cue") == cue)

        tokens = texts.select("feedback_id", F.explode_outer("words").alias("word"))
        hit_counts = (
            skewed_lookup_join(
                tokens, self._cues.distinct(), "word", spread_by="feedback_id"
            )
            .groupBy("feedback_id")
            .agg(
                count_hits("positive").alias("positive_hits"),
                count_hits("negative").alias("negative_hits"),
                F.array(*map(count_hits, _TOPICS)).alias("topic_hits"),
                F.expr("collect_set(word) FILTER (WHERE cue = 'stop') AS stop_words"),
            )
        )
        candidates = _keyword_candidates(
            is_stop_word="array_contains(stop_words, word)"
        )
        return texts.join(hit_counts, "feedback_id").select("*", candidates)


def _keyword_candidates(is_stop_word: str) -> Column:
    is_candidate = f"length(word) >= {MIN_KEYWORD_LENGTH} AND NOT {is_stop_word}"
    return F.expr(f"filter(words, word -> {is_candidate}) AS candidates")


def _get_valid_cues(cue_terms: DataFrame) -> DataFrame:
    """Return the (word, cue) pairs that can match. A cue is a known topic or the term's kind."""
    is_topic = F.col("kind") == "topic"
    cue = F.when(
        is_topic & F.col("topic_label").isin(*TOPICS), F.col("topic_label")
    ).when(F.col("kind").isin("positive", "negative", "stop"), F.col("kind"))
    cues = cue_terms.select(F.lower("term").alias("word"), cue.alias("cue"))
    return cues.where(F.isnotnull("cue") & F.col("word").rlike(rf"^{WORD}\z"))


def _word_in_terms_sql(terms: Iterable[str]) -> str:
    """Build a SQL IN predicate on `word`. Valid terms are alphanumeric, so need no escaping."""
    in_list = ", ".join(f"'{term}'" for term in sorted(terms))
    return f"word IN ({in_list})" if in_list else "false"


def _add_response_columns(hits: DataFrame) -> DataFrame:
    """Add the `RESPONSE_COLUMNS` to a DataFrame of texts with hit counts."""
    net_hits = F.expr("positive_hits - negative_hits")

    def label_by_polarity(positive: str, negative: str, neutral: str) -> Column:
        return (
            F.when(net_hits > 0, positive)
            .when(net_hits < 0, negative)
            .otherwise(neutral)
        )

    max_hits = F.array_max("topic_hits")
    best_topic = F.element_at(
        F.lit(_TOPICS), F.array_position("topic_hits", max_hits).cast("int")
    )
    score = mean_from_totals(
        net_hits, F.expr("greatest(positive_hits + negative_hits, 1)"), digits=1
    )
    total_topic_hits = F.expr(
        "aggregate(topic_hits, 0L, (total, hits) -> total + hits)"
    )
    return hits.withColumn("candidates", F.sort_array("candidates")).withColumns(
        {
            "sentiment": label_by_polarity("positive", "negative", "neutral"),
            "sentiment_score": score,
            "topic_label": F.when(max_hits > 0, best_topic).otherwise(
                label_by_polarity("General Positive", "General Negative", "Other")
            ),
            "topic_confidence": mean_from_totals(max_hits, total_topic_hits, digits=1),
            "extracted_keywords": most_frequent("candidates", KEYWORDS_PER_TEXT),
            "summary_sentence": first_sentence("raw_text"),
        }
    )
