"""Column expressions for parsing delivered text and catalog titles.

All of them are built from ``pyspark.sql.functions``, so they run inside
generated code on the executors and never fail on bad input: an unparsable
value becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal integer with an optional sign, and a decimal number with an
# optional sign and fraction.  Anything else ('NaN', '1e3', '3,5', '') is not
# a number here, even where a cast would accept it.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# The release year: four digits that fill a pair of parentheses on their own.
YEAR_PATTERN = r"\(([0-9]{4})\)"

# Rating lines separate fields with '::' or a tab; catalog lines use '::'.
RATING_SEPARATOR = "::|\t"
CATALOG_SEPARATOR = "::"


def with_values(frame: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """``frame`` plus ``columns``, each worked out once per row.

    Spark would move a later filter below a plain projection and repeat the
    columns' expressions there for every mention; it doesn't move one below a generator.
    """
    return frame.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def strip_cr(line: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_long(text: Column) -> Column:
    """Trim spaces and read a 64-bit decimal integer, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Trim spaces and read a decimal number, else NULL."""
    t = F.trim(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def extract_year(title: Column) -> Column:
    """The digits of the first '(dddd)' group in a title, as text, else NULL."""
    return F.nullif(F.regexp_extract(title, YEAR_PATTERN, 1), F.lit(""))


def split_fixed(text: Column, separator: str, n: int, i: int) -> Column:
    """Field ``i`` (0-based) of ``text`` cut into at most ``n`` fields; '' when missing."""
    return F.coalesce(F.get(F.split(text, separator, n), i), F.lit(""))


def utc_day(seconds: Column) -> Column:
    """The UTC date of epoch seconds, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def is_half_star(rating: Column) -> Column:
    """True for 0.5, 1.0, ..., 5.0: the rating scale."""
    return (rating >= 0.5) & (rating <= 5.0) & (F.floor(rating * 2) == rating * 2)
