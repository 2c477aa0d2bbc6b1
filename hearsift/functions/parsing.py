"""Parse numbers and dates from exports. Invalid input returns null and never raises an error."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from hearsift.functions.arithmetic import ColumnOrName
from hearsift.functions.dates import epoch_day

# Dates outside this range come from typos or from epoch milliseconds interpreted as seconds.
VALID_DATE_RANGE = (date(1678, 1, 1), date(2261, 12, 31))

_NUMBER = r"^ *([+-]?\d+(?:\.\d+)?) *\z"
_NUMBER_TO_TWO_PLACES = r"^ *([+-]?\d++(?:\.\d\d?)?)\d* *\z"
_INTEGER_PART = r"^ *([+-]?\d+)(?:\.\d+)? *\z"
_NEGATIVE_FRACTION = r"^ *-\d+\.0*[1-9]"
_YEAR_FIRST = r"^ *(\d{4}-\d\d-\d\d)(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *\z"
_MONTH_FIRST = r"^ *(\d\d?)/(\d\d?)/(\d{4}) *\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a number with an optional sign and fractional part as a double."""
    return F.regexp_extract(text, _NUMBER, 1).try_cast("double")


def parse_tenths(text: ColumnOrName) -> Column:
    """Parse a number and round it to one decimal place, half away from zero.

    The string is first truncated to two decimal places, because casting to double could otherwise
    round a value just below the midpoint up to it.
    """
    return F.round(
        F.regexp_extract(text, _NUMBER_TO_TWO_PLACES, 1).try_cast("double"), 1
    )


def parse_date(text: ColumnOrName) -> Column:
    """Parse a valid date in `yyyy-MM-dd`, `yyyy-MM-dd HH:mm:ss` or `M/d/yyyy` format."""
    return (
        F.when(
            F.rlike(text, F.lit(_MONTH_FIRST)),
            F.regexp_replace(text, _MONTH_FIRST, "$3-$1-$2"),
        )
        .otherwise(F.regexp_extract(text, _YEAR_FIRST, 1))
        .try_cast("date")
    )


def parse_epoch_date(text: ColumnOrName) -> Column:
    """Parse a string of epoch seconds as a UTC date."""
    whole_seconds = F.regexp_extract(text, _INTEGER_PART, 1).try_cast("double")
    return epoch_day(
        whole_seconds - F.rlike(text, F.lit(_NEGATIVE_FRACTION)).cast("int")
    )


def null_if_out_of_range(day: Column) -> Column:
    """Return the date if it is within `VALID_DATE_RANGE`, otherwise null."""
    return F.when(day.between(*VALID_DATE_RANGE), day)
