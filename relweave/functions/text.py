"""Text and date column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def trim_space(col: Column) -> Column:
    """Remove leading and trailing blanks, tabs and line breaks."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def digits_only(col: Column) -> Column:
    """True when the text consists of ASCII digits only (at least one)."""
    return col.rlike("^[0-9]+$")


def first_token(col: Column) -> Column:
    """Text before the first space (the whole text when there is none)."""
    return F.substring_index(col, " ", 1)


def parse_mdy(col: Column) -> Column:
    """Month/day/year text (``3/7/2006``) to a date; null when it is not a real date."""
    return F.try_to_date(col, "M/d/yyyy")


def date_from_parts(year: Column, month: Column, day: Column) -> Column:
    """A date from integer parts; null when any part is null or the date does not exist."""
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"), day.cast("string"))
    return F.when(year.isNotNull() & month.isNotNull() & day.isNotNull(),
                  F.try_to_date(text, "yyyy-M-d"))


def double_apostrophes(col: Column) -> Column:
    """Every apostrophe doubled, as stored in the author display name."""
    return F.replace(col, F.lit("'"), F.lit("''"))


# Three-letter month names, in calendar order, for the quarter rule.
MONTH_NAMES = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def month_quarter(month: Column) -> Column:
    """Quarter ``'1'``..``'4'`` of an exact three-letter month name, else null."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), month)
    return F.when(pos > 0, F.ceil(pos / F.lit(3)).cast("string"))
