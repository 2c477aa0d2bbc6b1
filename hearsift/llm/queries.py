"""Queries that run each operator on a full table from a data directory.

Each query returns one summary row per item so that results can be compared. Large outputs, such as
texts, token IDs and spans, are reported as counts and digests.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearsift.llm.bpe import BpeCodec, tokenizer_path
from hearsift.llm.jaccard import JoinSettings, near_duplicate_groups
from hearsift.llm.language import LanguageModel
from hearsift.llm.licenses import scan_licenses
from hearsift.llm.packing import cut_pieces, pack
from hearsift.llm.pii import RECOGNIZERS, find_pii
from hearsift.llm.quality import COUNT_DESCRIPTIONS, assess_quality
from hearsift.llm.secret_scan import SECRET_PATTERNS, find_secrets
from hearsift.llm.substrings import remove_duplicate_substrings
from hearsift.llm.top_k import quantize, top_k
from hearsift.operators.execution import repartition_if_small, with_columns_once
from hearsift.sources.filesystem import literal_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 0


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{sf_dir}/{name}.parquet"))


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect licenses in each document. The base columns cover literal mentions only."""

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{matches_col}.label")), ",")

    scanned = _read_documents(spark, sf_dir).select(
        "doc_id", scan_licenses("text").alias("found")
    )
    mentions = F.filter("found.matches", lambda match: match["form"] == "mention")
    return scanned.select("doc_id", "found.*", mentions.alias("base")).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect secrets in each document. The base columns exclude entropy-based matches."""
    scanned = with_columns_once(
        _read_documents(spark, sf_dir), found=find_secrets("text")
    )
    return _summarize_spans(scanned, [pattern.kind for pattern in SECRET_PATTERNS])


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every 20-word substring that occurred earlier and summarize the remaining text."""
    single_spaced = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " "
    )
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return remove_duplicate_substrings(docs, window=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(single_spaced), 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document with the word-level BPE vocabulary."""
    codec = BpeCodec(spark, tokenizer_path(WORD_TOKENIZER))
    round_tripped = _read_documents(spark, sf_dir).select(
        "doc_id", codec.round_trip("text").alias("coded")
    )
    ids_as_text = F.array_join(F.col("coded.ids").cast("array<string>"), " ")
    return round_tripped.select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(ids_as_text, 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, sf_dir, "documents")
    return near_duplicate_groups(
        docs, JoinSettings(shingle_words=4, threshold=0.85)
    ).select("doc_id", "n_shingles", "component_id", "set_id", "component_size")


def top_k_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by quantized inner product."""
    vectors = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("embedding")
    )
    return top_k(
        vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5, exclude_own_id=True
    )


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the placement of each piece."""
    pieces = cut_pieces(
        _read_documents(spark, sf_dir), tokenizer_path(BYTE_TOKENIZER), END_OF_DOCUMENT
    )
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and rule results. Base rules check length and repetition."""
    base_counts = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_rules = F.lit(["too_short", "repeated_words"])
    assessed = with_columns_once(
        _read_documents(spark, sf_dir), quality=assess_quality("text")
    )
    return assessed.select("doc_id", "quality.*").select(
        "doc_id",
        *base_counts,
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *(name for name in COUNT_DESCRIPTIONS if name not in base_counts),
    )


def pii_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect PII in each document. The base columns exclude tentative recognizers."""
    scanned = _read_documents(spark, sf_dir).select(
        "doc_id", find_pii("text").alias("found")
    )
    return _summarize_spans(
        scanned, [r.kind for r in RECOGNIZERS if not r.is_tentative]
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a 20% holdout set.

    `lang_accepted` is "und" when the margin is too small for `lang_pred` to be reliable.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = LanguageModel.fit(read_table(spark, sf_dir, "documents").where(~held_out))
    predictions = _read_documents(spark, sf_dir).select(
        "doc_id", model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("found.best_lang").alias("lang_pred"),
        "found.score",
        "found.margin",
        F.col("found.lang").alias("lang_accepted"),
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_if_small(
        read_table(spark, sf_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _summarize_spans(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize `found` as a count per base kind, a digest of those spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return docs.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )
