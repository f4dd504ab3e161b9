"""Tests for unpivoting a wide DataFrame (one column per ticker and field) into long-format bars."""

import pytest

from tests.support import NAN, assert_same_rows, day, make_dataframe
from tickloom.operators.vendor import wide_to_long


@pytest.fixture
def wide(spark):
    rows = [(0.1 + 0.2, day(0), 5, 2.0), (NAN, day(1), 6, 1e-9), (1.0, None, 7, 3.0)]
    return make_dataframe(spark, rows, "a double, b date, c int, d double")


@pytest.mark.parametrize(
    "names",
    [
        ("A.X|Close", "Date", "A.X| volume", "B|Close"),
        ("Close|A.X", " DATETIME", "Volume|A.X", "Close|B"),
    ],
)
def test_accepts_ticker_and_field_in_either_order(wide, names):
    bars = wide_to_long(wide.toDF(*names), [" a.x", "b", "absent"])
    expected = [
        (day(0), "A.X", 0.1 + 0.2, 0.1 + 0.2, 5.0),
        (day(0), "B", 2.0, 2.0, None),
        (day(1), "B", 1e-9, 1e-9, None),
    ]
    assert_same_rows(bars.drop("open", "high", "low"), expected, tolerance=0)


def test_flat_frame_uses_first_column_as_date_and_requires_one_ticker(wide):
    flat_df = wide.select("b", "a", "d").toDF("index", "Close", "Adj Close")
    bars = wide_to_long(flat_df, ["a"]).select("date", "ticker", "adj_close")
    assert_same_rows(bars, [(day(0), "A", 2.0)])
    with pytest.raises(ValueError, match="flat_needs_one_ticker"):
        wide_to_long(flat_df, ["a", "b"])


@pytest.mark.parametrize(
    ("tickers", "reason"), [([" "], "no_tickers"), (["z"], "no_usable")]
)
def test_raises_when_no_requested_ticker_is_present(wide, tickers, reason):
    with pytest.raises(ValueError, match=reason):
        wide_to_long(wide.toDF("A|Close", "date", "A|Volume", "B|Close"), tickers)
