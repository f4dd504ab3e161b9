"""Parse CSV text into records and cells using built-in expressions.

Spark's CSV source maps all files in a scan to one header by position, so a file with reordered
columns is silently misread. These expressions resolve each file against its own header in a
single scan. The dialect uses comma delimiters, LF or CRLF line endings, and double-quoted cells
with inner quotes escaped by doubling. All quantifiers are possessive, so matching neither
backtracks nor recurses.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from tickloom.functions.text import WHITE_SPACE, empty_to_null, has_text

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_INSIDE_QUOTES}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_CELL}(?:,{_CELL})*+)(?:\r?\n|\z)"
_FIRST_RECORD = rf"\A(?:[[{WHITE_SPACE}]&&[^\n]]*+\n)*+{_RECORD}"
_CELL_AND_COMMA = rf'((?:"{_INSIDE_QUOTES}")?+[^,]*+),'
_QUOTED_START = rf'\A"({_INSIDE_QUOTES})"'


def header_record(content: Column) -> Column:
    """Return the first non-blank record, or null if there is none."""
    return when(has_text(content), regexp_extract(content, _FIRST_RECORD, 1))


def data_records(content: Column) -> Column:
    """Return an array of the records after the header, skipping blank lines."""
    records = when(
        content.contains('"'), regexp_extract_all(content, lit(_RECORD), 1)
    ).otherwise(split(content, r"\r?\n"))
    return F.filter(F.filter(records, has_text), lambda _, index: index > 0)


def split_cells(record: Column) -> Column:
    """Split a record into an array of unquoted cells."""
    raw = regexp_extract_all(concat(record, lit(",")), lit(_CELL_AND_COMMA), 1)
    return when(record.contains('"'), transform(raw, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(cell: Column) -> Column:
    unescaped = replace(regexp_extract(cell, _QUOTED_START, 1), lit('""'), lit('"'))
    suffix = regexp_replace(cell, _QUOTED_START, "")
    return when(cell.startswith('"'), concat(unescaped, suffix)).otherwise(cell)


def get_cell_by_name(name: Column | str) -> Column:
    """Return the first value in ``cells`` whose ``header`` is ``name``; null if absent or empty."""
    return empty_to_null(get("cells", array_position("header", name).cast("int") - 1))
