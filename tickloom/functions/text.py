"""Strict parsing of string columns. Invalid values become null."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nanvl,
    nullif,
    rint,
    split,
    substring,
    transform,
    when,
)

# All Unicode whitespace characters; the highest is the ideographic space (U+3000).
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_NUMBER = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+"
_PADDED_NUMBER = rf"\A[{WHITE_SPACE}]*+{_NUMBER}[{WHITE_SPACE}]*+\z"
_INTEGER = r"\A[+-]?\d+\z"
_LEADING_DATE = r"\A(?!0000)\d{4}-\d\d-\d\d"


def strip(text: Column) -> Column:
    """Strip all leading and trailing whitespace, including the tabs that ``trim`` would leave."""
    return btrim(text, lit(WHITE_SPACE))


def has_text(text: Column) -> Column:
    """Check whether the string contains a non-whitespace character."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def stripped_lines(text: Column) -> Column:
    """Split on LF, CR or CRLF and strip each line."""
    return transform(split(text, r"\r\n?|\n"), strip)


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def parse_number(text: Column) -> Column:
    """Parse a finite decimal or scientific number. Unlike a cast, reject ``1d`` and ``inf``."""
    number = when(text.rlike(_PADDED_NUMBER), strip(text)).try_cast("double")
    # Modulo infinity turns an overflow such as 1e999 into NaN and leaves finite numbers unchanged.
    # Testing for infinity instead would make Spark parse the text twice.
    return nanvl(number % math.inf, lit(None))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a bigint; null on overflow."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_whole_number(text: Column) -> Column:
    """Parse any integral value, such as ``10.0`` or ``1e1``, as a bigint; null on overflow."""
    number = parse_number(text)
    is_whole = (number == rint(number)) & (F.abs(number) < 2.0**63)
    return coalesce(
        parse_integer(strip(text)), when(is_whole, number.try_cast("bigint"))
    )


def leading_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` prefix as a date, ignoring any trailing time or time zone."""
    return when(text.rlike(_LEADING_DATE), substring(text, 1, 10).try_cast("date"))
