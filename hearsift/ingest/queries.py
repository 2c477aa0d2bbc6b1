"""Run layout detection and normalization on the export archive in a data folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from hearsift.ingest.inspection import trial_load_sizes
from hearsift.ingest.layouts import (
    BUILT_IN_LAYOUTS,
    Layout,
    describe_files,
    is_top_level_csv,
    match_layout,
    filter_layouts_by_name,
    build_read_plan,
)
from hearsift.ingest.normalize import normalize_records
from hearsift.ingest.staged import load_staged
from hearsift.sources.archive import read_archived_headers, read_archived_records
from hearsift.tables import (
    EXPORT_FILES,
    EXPORT_RECORDS,
    RAW_FEEDBACK,
    RUN_LOG,
    STAGED_FEEDBACK,
)
from hearsift.warehouse.data_folders import read_table, shallow_clone

# The customer questionnaire export does not match any built-in layout.
QUESTIONNAIRE_SUFFIX = "_survey_answers.csv"
QUESTIONNAIRE_LAYOUT = Layout(
    name="questionnaire",
    source="manual",
    source_id="feedback_id",
    raw_text="feedback_text",
    rating="rating",
    author="customer_name",
    feedback_date="date",
)


def _read_loadable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, EXPORT_FILES).where(
        is_top_level_csv("file_path")
    )


def _normalize_files(
    files: DataFrame, data_dir: str, layouts: Sequence[Layout]
) -> DataFrame:
    records = read_table(files.sparkSession, data_dir, EXPORT_RECORDS)
    return normalize_records(
        read_archived_records(files, records, build_read_plan(layouts))
    )


def _adapt(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    files = _read_loadable_files(spark, data_dir).where(
        match_layout("file_path")["name"] == name
    )
    return _normalize_files(files, data_dir, filter_layouts_by_name(name))


def detect_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report folder load eligibility, layout and missing columns for each export."""
    return describe_files(
        read_archived_headers(read_table(spark, data_dir, EXPORT_FILES))
    )


def adapt_amazon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize marketplace reviews, which are dated in epoch seconds, into feedback rows."""
    return _adapt(spark, data_dir, "amazon")


def adapt_twitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize social posts, which have no rating or date, into feedback rows."""
    return _adapt(spark, data_dir, "twitter")


def adapt_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize support tickets into feedback rows."""
    return _adapt(spark, data_dir, "support")


def adapt_yelp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize local business reviews into feedback rows."""
    return _adapt(spark, data_dir, "yelp")


def adapt_clothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize clothing shop reviews, which have no ID, author or date, into feedback rows."""
    return _adapt(spark, data_dir, "clothing")


def adapt_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize manually maintained files, whose names match no channel, into feedback rows."""
    return _adapt(spark, data_dir, "sample")


def adapt_custom_layout(
    spark: SparkSession,
    data_dir: str,
    layout: Layout = QUESTIONNAIRE_LAYOUT,
    suffix: str = QUESTIONNAIRE_SUFFIX,
) -> DataFrame:
    """Normalize the exports whose names end in `suffix`, using a custom layout."""
    files = _read_loadable_files(spark, data_dir).where(
        F.col("file_path").endswith(suffix)
    )
    return _normalize_files(files, data_dir, [layout])


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize all channels' exports into one DataFrame, using each file's detected layout."""
    return _normalize_files(
        _read_loadable_files(spark, data_dir), data_dir, BUILT_IN_LAYOUTS
    )


def load_staged_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the staged feedback into a shallow clone and return the new rows."""
    warehouse = shallow_clone(spark, data_dir, RAW_FEEDBACK, RUN_LOG)
    return load_staged(warehouse, read_table(spark, data_dir, STAGED_FEEDBACK))
