"""Shared DuckDB SQL expressions for parsing and cleaning input data."""

WHITESPACE_CHARS = r"\s\x0b\x1c-\x1f\x{85}\pZ"

_QUOTED_FIELD_PATTERN = '"(?:[^"]|"")*"'
_CSV_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?[^,\n]*"


def finite_or_null_sql(value: str) -> str:
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def strip_whitespace_sql(text: str) -> str:
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def number(text: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    value = finite_or_null_sql(f"try_cast({strip_whitespace_sql(text)} AS DOUBLE)")
    return f"CASE WHEN regexp_full_match({strip_whitespace_sql(text)}, '{pattern}') THEN {value} END"


def parse_date_prefix_sql(text: str) -> str:
    return rf"""CASE WHEN regexp_matches({text}, '^\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'
        THEN try_cast(left({text}, 10) AS DATE) END"""


def split_lines_sql(text: str) -> str:
    lines = rf"regexp_split_to_array({text}, '\r\n|\r|\n')"
    return f"list_transform({lines}, lambda l: {strip_whitespace_sql('l')})"


def parse_csv_rows_sql(content: str) -> str:
    """Return SQL that parses CSV text into non-blank rows of unquoted fields, header first."""
    terminated_records = f"regexp_extract_all({content} || chr(13) || chr(10), '{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*\\n')"
    records = rf"list_transform({terminated_records}, lambda r: regexp_replace(r, '\r?\n$', ''))"
    fields = f"regexp_extract_all(r || ',', '((?:{_QUOTED_FIELD_PATTERN})?[^,]*),', 1)"
    unquoted = f"""if(regexp_full_match(c, '{_QUOTED_FIELD_PATTERN}'), replace(c[2:-2], '""', '"'), c)"""
    return f"""list_transform(
        list_filter({records}, lambda r: regexp_matches(r, '[^{WHITESPACE_CHARS}]')),
        lambda r: list_transform({fields}, lambda c: {unquoted}))"""
