"""Parse CSV records into cells.

A cell that starts with a double quote extends to its closing quote and may contain commas, line
breaks and doubled quotes. Quotes anywhere else are literal, as are backslashes.

Parsing uses regular expressions because `from_csv` requires one schema for all rows and cannot
distinguish a record with too many cells (malformed) from one with too few (allowed).
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import ColumnOrName

# Cell values that are treated as null.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_QUOTED_PREFIX = r'"(?:[^"]++|"")*+'
_CELL = rf'(?:{_QUOTED_PREFIX}"?)?+[^,\n]*+'


def split_cells(record: ColumnOrName) -> Column:
    """Split a record into cells, preserving their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1)


def has_unclosed_quote(cell: Column) -> Column:
    """Check whether a cell has an opening quote but no closing quote."""
    return cell.rlike(rf"\A{_QUOTED_PREFIX}\z")


def header_names(header_line: ColumnOrName) -> Column:
    """Extract the column names from a header record."""
    return F.transform(split_cells(header_line), unquote)


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes."""
    # Slice by byte to avoid counting the characters of a long string.
    inner = F.substring(cell.cast("binary"), 2, F.octet_length(cell) - 2).cast("string")
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(cell)


def cell_value(cell: Column, null_values: Sequence[str]) -> Column:
    """Return the unquoted cell, or null if it is absent or in `null_values` (quoted or not)."""
    null_variants = [*null_values, *(f'"{marker}"' for marker in null_values)]
    return F.when(~cell.isin(null_variants), unquote(cell))
