"""Column mappings for each channel's export, and layout detection by file name."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The feedback columns that are mapped from an export's cells.
MAPPED_COLUMNS = (
    "source_id",
    "raw_text",
    "rating",
    "author",
    "feedback_date",
    "product_name",
)


@dataclass(frozen=True, kw_only=True)
class Layout:
    """Maps each of `MAPPED_COLUMNS` to a header name, or None if the export has no such column.

    A file matches this layout if its name contains one of the lowercase `name_hints`. Dates are
    parsed as epoch seconds if `epoch_dates` is set, with the Spark pattern `date_format` if one is
    given, and with `parsing.parse_date` otherwise.
    """

    name: str
    name_hints: tuple[str, ...] = ()
    source: str
    source_id: str | None = None
    raw_text: str
    rating: str | None = None
    author: str | None = None
    feedback_date: str | None = None
    product_name: str | None = None
    epoch_dates: bool = False
    date_format: str | None = None


# Column mappings for each channel's export, in the order they are matched against file names.
BUILT_IN_LAYOUTS = (
    Layout(
        name="amazon",
        name_hints=("amazon",),
        source="amazon_review",
        source_id="Id",
        raw_text="Text",
        rating="Score",
        author="ProfileName",
        feedback_date="Time",
        product_name="ProductId",
        epoch_dates=True,
    ),
    Layout(
        name="twitter",
        name_hints=("twitter", "airline"),
        source="twitter",
        source_id="tweet_id",
        raw_text="text",
        author="name",
        product_name="airline",
    ),
    Layout(
        name="support",
        name_hints=("support", "ticket"),
        source="support_ticket",
        source_id="Ticket ID",
        raw_text="Ticket Description",
        rating="Customer Satisfaction Rating",
        author="Customer Name",
        feedback_date="Date of Purchase",
        product_name="Product Purchased",
    ),
    Layout(
        name="yelp",
        name_hints=("yelp",),
        source="yelp",
        source_id="review_id",
        raw_text="text",
        rating="stars",
        author="user_id",
        feedback_date="date",
        product_name="business_id",
    ),
    Layout(
        name="clothing",
        name_hints=("clothing", "ecommerce"),
        source="clothing_review",
        raw_text="Review Text",
        rating="Rating",
        product_name="Division Name",
    ),
    Layout(
        name="sample",
        source="manual",
        source_id="source_id",
        raw_text="raw_text",
        rating="rating",
        author="author",
        feedback_date="feedback_date",
        product_name="product_name",
    ),
)

_METADATA_FIELD_TYPES = {
    "name": "string",
    "source": "string",
    "epoch_dates": "boolean",
    "date_format": "string",
}
_FIELD_TYPES = _METADATA_FIELD_TYPES | dict.fromkeys(MAPPED_COLUMNS, "string")
_LAYOUT_TYPE = f"struct<{', '.join(map(' '.join, _FIELD_TYPES.items()))}>"


def filter_layouts_by_name(
    name: str, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> list[Layout]:
    """Return a list of only the named layout, to force it for all files; empty if unknown."""
    return [layout for layout in layouts if layout.name == name]


def is_top_level_csv(path_col: str) -> Column:
    """Check whether a relative path is a top-level CSV file, and so included in a folder load."""
    return F.col(path_col).endswith(".csv") & ~F.col(path_col).contains("/")


def match_layout(path_col: str, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS) -> Column:
    """Return the first layout with a hint in the file name, as a struct.

    Falls back to the last layout. Matching ignores folders, the extension and case.
    """
    file_name = F.substring_index(path_col, "/", -1)
    stem = F.lower(F.regexp_replace(file_name, r"(?<=.)\.[^.]*\z", ""))
    matches = [
        F.when(
            stem.rlike("|".join(rf"\Q{hint}\E" for hint in layout.name_hints)), index
        )
        for index, layout in enumerate(layouts[:-1])
        if layout.name_hints
    ]
    layouts_json = json.dumps([asdict(layout) for layout in layouts])
    layout_structs = F.from_json(F.lit(layouts_json), f"array<{_LAYOUT_TYPE}>")
    return F.get(layout_structs, F.coalesce(*matches, F.lit(len(layouts) - 1)))


def build_read_plan(layouts: Sequence[Layout] = BUILT_IN_LAYOUTS) -> Column:
    """Build a struct describing how to parse a file, from its `file_path` and `header`.

    The struct holds the layout's name, source and date settings, the header's `width`, and the cell
    index of each of `MAPPED_COLUMNS` (-1 if missing). Duplicate header names use the first match.
    """
    layout = match_layout("file_path", layouts)
    metadata_fields = [layout[name].alias(name) for name in _METADATA_FIELD_TYPES]
    cell_indices = [
        (F.array_position("header", layout[name]).cast("int") - 1).alias(name)
        for name in MAPPED_COLUMNS
    ]
    return F.struct(*metadata_fields, F.size("header").alias("width"), *cell_indices)


def find_missing_columns(layout_col: str, header_col: str) -> Column:
    """Return the sorted column names that the layout expects but the header lacks."""
    expected = F.array_compact(
        F.array(*(f"{layout_col}.{column}" for column in MAPPED_COLUMNS))
    )
    return F.sort_array(F.array_except(expected, header_col))


def describe_files(
    headers: DataFrame, layouts: Sequence[Layout] = BUILT_IN_LAYOUTS
) -> DataFrame:
    """Report folder load eligibility, layout and missing columns for each (file_path, header)."""
    return headers.withColumn("detected", match_layout("file_path", layouts)).select(
        "file_path",
        is_top_level_csv("file_path").alias("is_selected"),
        F.col("detected.name").alias("layout"),
        "detected.source",
        find_missing_columns("detected", "header").alias("absent_columns"),
    )
