"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the input columns, recomputing `n_chars` where the text changed.
Extra columns are passed through regardless of name, any column may be null, texts are never
truncated, and empty input produces empty output.

When run as a script, it writes one row per assembled sequence:

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearsift.llm.bpe import tokenizer_path
from hearsift.llm.jaccard import drop_near_duplicates
from hearsift.llm.packing import assemble_sequences, cut_pieces, pack
from hearsift.llm.pii import mask_pii
from hearsift.llm.quality import filter_passing_documents
from hearsift.llm.queries import BYTE_TOKENIZER, END_OF_DOCUMENT, read_table
from hearsift.llm.storage import stored
from hearsift.llm.substrings import remove_duplicate_substrings
from hearsift.operators.execution import repartition_if_small
from hearsift.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text.

    Duplicate rows get the same outcome, and thresholds are inclusive.
    """
    return filter_passing_documents(repartition_if_small(docs, "doc_id"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (5-word shingles, Jaccard threshold 0.8).

    Keeps a single row with the smallest id. Null and empty texts are never clustered.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 20-word spans that occurred earlier, and drop documents that become empty.

    Null and empty texts, and rows with a null id, are unchanged. Among duplicate rows, one counts
    as the first occurrence.
    """
    cleaned = remove_duplicate_substrings(
        docs.select("doc_id", "text", _non_text_columns().alias("others"))
    )
    remaining = cleaned.where("n_removed = 0 OR n_removed < n_words")
    return _with_updated_text(remaining, docs.columns, F.col("n_removed") > 0)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as `[EMAIL]`.

    All rows are preserved, including duplicates, and null text stays null.
    """
    masked = repartition_if_small(docs, "doc_id").select(
        F.col("text").alias("before"),
        mask_pii("text").alias("text"),
        _non_text_columns().alias("others"),
    )
    return _with_updated_text(masked, docs.columns, F.col("text") != F.col("before"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its `ids` and position in a 2,048-token sequence.

    All rows are packed, including duplicates. Null or empty text yields only the end-of-document id.
    """
    chunks = cut_pieces(
        repartition_if_small(docs, "doc_id"),
        tokenizer_path(BYTE_TOKENIZER),
        END_OF_DOCUMENT,
    )
    packed = pack(chunks).withColumn("ids_crc32", F.crc32("ids"))
    return packed.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "gap",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", remove_repeated_passages),
    ("pii", mask_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _non_text_columns() -> Column:
    return F.struct("*").dropFields("text")


def _with_updated_text(
    df: DataFrame, columns: list[str], is_changed: Column
) -> DataFrame:
    """Rebuild the original `columns` from the updated `text` and the `others` struct."""
    exprs = {name: F.col("others").getField(name) for name in columns} | {
        "text": F.col("text")
    }
    if "n_chars" in exprs:
        length = F.length("text").cast(df.schema["others"].dataType["n_chars"].dataType)
        exprs["n_chars"] = F.when(is_changed, length).otherwise(exprs["n_chars"])
    return df.select(*(expr.alias(name) for name, expr in exprs.items()))


def main(argv: list[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn documents into training sequences.")
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    assemble_sequences(run(build_session(), args.data)).write.parquet(args.output)


if __name__ == "__main__":
    main()
