"""Compare text and CSV expressions with Python's parsers. The malformed inputs are synthetic."""

import csv
import io
import random
import sys

from pyspark.sql.functions import array_prepend, col, size, transform

from tests.support import day, make_dataframe, to_tuples
from tickloom.functions import csv_text, text
from tickloom.functions.numeric import format_fixed_decimals


def _evaluate_expression(spark, expression, values, data_type: str = "string") -> dict:
    df = make_dataframe(spark, [(value,) for value in values], f"value {data_type}")
    return dict(to_tuples(df.select("value", expression(col("value")))))


def test_strip_matches_python_strip(spark):
    whitespace = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    values = [
        f"{char}a{char}b{char * 2}" for char in (*whitespace, "\0", "\u200b", "")
    ] + whitespace
    assert _evaluate_expression(spark, text.strip, values) == {
        value: value.strip() for value in values
    }


def test_parse_number_accepts_only_finite_decimal_and_scientific_values(spark):
    valid = {
        "1": 1,
        "\t-2.50 ": -2.5,
        "+.5e1": 5,
        "6.": 6,
        "\u20037": 7,
        "1e308": 1e308,
    }
    invalid = [
        "",
        "-",
        ".",
        "1e",
        "1d",
        "0x10",
        "1,000",
        "1 2",
        "NaN",
        "inf",
        "1e999",
        "٣",
        None,
    ]
    assert _evaluate_expression(
        spark, text.parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_whole_number_preserves_precision(spark):
    cases = {
        "10.0": 10,
        " 1e1": 10,
        "10.5": None,
        "1e30": None,
        str(2**63 - 1): 2**63 - 1,
    }
    assert _evaluate_expression(spark, text.parse_whole_number, cases) == cases


def test_date_parsing_ignores_timezone_offset(spark):
    valid = dict.fromkeys(
        ["2024-01-02", "2024-01-02 23:59-12:00", "2024-01-02T00:00+14:00"], day(1)
    )
    invalid = [
        "2023-02-29",
        "2024-1-2",
        " 2024-01-02",
        "02.01.2024",
        "0000-01-01",
        "2024",
        None,
    ]
    assert _evaluate_expression(
        spark, text.leading_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_format_fixed_decimals_rounds_exact_binary_value(spark):
    cases = {
        0.03125: "0.0312",
        0.00015: "0.0001",
        -1e-9: "-0.0000",
        1e4: "10000.0000",
        None: "nan",
    }
    assert (
        _evaluate_expression(
            spark, lambda value: format_fixed_decimals(value, 4), cases, "double"
        )
        == cases
    )


def test_python_csv_writer_output_round_trips(spark):
    rng, rows_by_csv = random.Random(3), {}
    for _ in range(300):
        cells = ("".join(rng.choices('a,"\n é', k=rng.randrange(5))) for _ in range(12))
        rows = [list(row) for row in zip(cells, cells, cells)]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\n", "\r\n"])
        )
        writer.writerows([[], *rows[:2], [], *rows[2:]])
        rows_by_csv[buffer.getvalue()] = rows

    def parse_csv(content):
        records = array_prepend(
            csv_text.data_records(content), csv_text.header_record(content)
        )
        return transform(records, csv_text.split_cells)

    assert _evaluate_expression(spark, parse_csv, rows_by_csv) == rows_by_csv


def test_long_and_unterminated_cells_do_not_overflow_regex_stack(spark):
    long_cell = '"' + 'ab""\n' * 200_000 + '"'
    values = [f"name\n{long_cell}\n2", 'name\n"' + "x,y\n" * 50_000]
    counts = _evaluate_expression(
        spark, lambda content: size(csv_text.data_records(content)), values
    )
    assert [counts[value] for value in values] == [2, 50_000]
