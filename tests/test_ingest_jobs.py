"""Tests for ingestion and feature job I/O, reporting and validation. All files are synthetic."""

from collections import Counter
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    day,
    read_report,
    to_tuples,
    write_files,
    write_parquet,
)
from tickloom.plans import features, ingest
from tickloom.queries import features as feature_queries
from tickloom.queries.inputs import download_paths
from tickloom.schemas import DOWNLOAD_ROWS_SCHEMA, DOWNLOADS_SCHEMA
from tickloom.settings import FeatureSettings, Settings, SweepSettings
from tickloom.sources.tables import read_csv

HEADER = "date,ticker,open,high,low,close,volume\n"


def _make_price_csv(ticker: str, day_offsets: range) -> str:
    return HEADER + "".join(
        f"{day(n)},{ticker},1,2,1,{10 + n % 3},{n + 1}\n" for n in day_offsets
    )


@pytest.fixture
def exports(tmp_path) -> str:
    file_contents = {
        "2024/first half.csv": "\ufeff" + _make_price_csv("a", range(0, 12)),
        "2024/50% more+.CSV": _make_price_csv("A", range(8, 20)).replace("\n", "\r\n"),
        "turned.csv": "\nVOLUME,Close,low,high,open,ticker,date\n5,4,3,2,1,b,2024-01-01\n",
        "no volume.csv": "date,ticker,open,high,low,close\n2024-01-01,C,1,1,1,1\n",
        "bare.csv": HEADER,
    }
    return write_files(tmp_path / "exports", file_contents)


def test_raw_parquet_and_csv_outputs_match(spark, odd_dir, tmp_path):
    outputs = str(tmp_path / "prices.parquet"), str(tmp_path / "prices.csv")
    ingest.ingest_downloads(spark, *download_paths(odd_dir), *outputs, ticker_limit=1)
    prices_df = ingest.ingest_downloads(spark, *download_paths(odd_dir), *outputs)
    assert (
        assert_same_rows(read_csv(spark, outputs[1], prices_df.schema), prices_df) > 0
    )
    assert len(read_report(outputs[1])) == prices_df.count()
    parquet_df, csv_df = (ingest.read_bars(spark, path, path) for path in outputs)
    assert_same_rows(csv_df, parquet_df)


def test_ingestion_reports_missing_data_and_filters_by_date_range(spark, tmp_path):
    requests = [
        {"download_id": 1, "arg_tickers": ["a", "b"], "header": [("Close", "A")]},
        {"download_id": 2, "arg_tickers": ["a", "b"], "header": [("Close", None)]},
        {"download_id": 3, "arg_ticker_file": "# none", "header": [("A", "Close")]},
    ]
    rows = [
        (download_id, str(day(n)), [str(n)])
        for download_id in (1, 2, 3)
        for n in (1, 2, 3)
    ]
    downloads_path = write_parquet(
        tmp_path / "downloads.parquet", requests, DOWNLOADS_SCHEMA
    )
    rows_path = write_parquet(tmp_path / "rows.parquet", rows, DOWNLOAD_ROWS_SCHEMA)
    outputs = str(tmp_path / "prices.parquet"), str(tmp_path / "prices.csv")
    prices_df = ingest.ingest_downloads(
        spark, downloads_path, rows_path, *outputs, start=day(2), end=day(3)
    )
    assert to_tuples(prices_df) == [(1, day(2), "A", None, None, None, 2.0, 2.0, None)]
    problems = {
        tuple(row.values()) for row in read_report(f"{outputs[0]}.problems.csv")
    }
    assert problems == {
        ("1", "ok", "B"),
        ("2", "flat_needs_one_ticker", "A"),
        ("2", "flat_needs_one_ticker", "B"),
        ("3", "no_tickers", ""),
    }
    empty_report = str(tmp_path / "empty.csv")
    ingest.resolve_universe(spark, downloads_path, empty_report)
    assert read_report(empty_report) == [
        {"download_id": "3", "source": "arg_ticker_file"}
    ]

    ticker_file = (
        write_files(tmp_path, {"tickers.txt": "# only one\n a \n"}) + "/tickers.txt"
    )
    prices_df = ingest.ingest_downloads(
        spark, downloads_path, rows_path, *outputs, ticker_file=ticker_file
    )
    assert to_tuples(prices_df.select("ticker")) == [("A",)] * 9

    ingest_watchlist = partial(
        ingest.ingest_downloads, spark, downloads_path, rows_path, *outputs
    )
    assert ingest_watchlist(watchlist_file=ticker_file).count() == 3
    assert ingest_watchlist(watchlist="b, z", watchlist_file=ticker_file).isEmpty()
    assert sorted(row["ticker"] for row in read_report(f"{outputs[0]}.absent.csv")) == [
        "B",
        "Z",
    ]


def test_load_price_files_reads_directory_and_reports_skipped_files(
    spark, exports, tmp_path
):
    write_files(Path(exports), {"binary.csv": b"\xff\xfe\x00"})
    output_path = str(tmp_path / "bars.parquet")
    bars = ingest.load_price_files(spark, exports, output_path)
    assert Counter(row[1] for row in to_tuples(bars)) == {"A": 20, "B": 1}
    assert to_tuples(bars.where("ticker = 'B'")) == [
        (day(0), "B", 1.0, 2.0, 3.0, 4.0, 4.0, 5.0)
    ]
    skipped_files = {
        tuple(row.values()) for row in read_report(f"{output_path}.skipped.csv")
    }
    assert skipped_files == {
        ("no volume.csv", "missing_columns", "volume"),
        ("binary.csv", "unreadable", ""),
    }


def test_falls_back_to_csv_only_when_source_is_missing(
    spark, odd_dir, exports, tmp_path
):
    def get_output_tickers(prices_path: str, fallback_path: str | None) -> set:
        features_df = features.build_features(
            spark, prices_path, str(tmp_path / "out"), fallback_csv=fallback_path
        )
        return {row[1] for row in to_tuples(features_df)}

    missing_path = str(tmp_path / "missing.parquet")
    assert (
        get_output_tickers(missing_path, exports)
        == get_output_tickers(f"{exports}/2024/first half.csv", None)
        == {"A"}
    )
    assert "HOT" in get_output_tickers(f"{odd_dir}/prices.parquet", exports)
    with pytest.raises(ValueError, match="open, high, low, close, volume"):
        get_output_tickers(
            write_parquet(tmp_path / "thin.PARQUET", [], "date date, ticker string"),
            exports,
        )
    for fallback_path in (None, str(tmp_path / "missing too")):
        with pytest.raises(FileNotFoundError, match="raw prices"):
            get_output_tickers(missing_path, fallback_path)


def test_feature_job_accepts_restated_bars(spark, odd_dir, tmp_path):
    prices_path = f"{odd_dir}/prices.parquet"
    weekly_path = str(tmp_path / "weekly")
    restated_df = ingest.restate_prices(
        spark, prices_path, weekly_path, adjust=True, interval="week"
    )
    stock_split_df = restated_df.where("ticker = 'SPLITS'").select(
        "open", "close", "days"
    )
    assert_same_rows(stock_split_df, [(10.0, 10.0, 7)])
    rows = to_tuples(
        features.build_features(spark, weekly_path, str(tmp_path / "features"))
    )
    assert {row[0].strftime("%A") for row in rows} == {"Sunday"}
    with pytest.raises(ValueError, match="fortnight"):
        ingest.restate_prices(spark, prices_path, weekly_path, interval="fortnight")


def test_each_ticker_is_written_to_one_file_sorted_by_date(spark, market_dir, tmp_path):
    prices_path = f"{market_dir}/prices.parquet"
    output_path = tmp_path / "features"
    features.build_features(spark, prices_path, str(output_path), partitions=7)
    features_df = features.build_features(
        spark, prices_path, str(output_path), partitions=3
    )
    paths = output_path.rglob("*.parquet")
    rows_by_file = [
        to_tuples(pq.read_table(path, columns=["ticker", "date"])) for path in paths
    ]
    assert len(rows_by_file) == 3 and all(rows == sorted(rows) for rows in rows_by_file)
    files_per_ticker = Counter(
        ticker for rows in rows_by_file for ticker in {row[0] for row in rows}
    )
    assert set(files_per_ticker.values()) == {1}
    assert_same_rows(features_df, feature_queries.build_features(spark, market_dir))


def test_feature_columns_match_settings(spark, odd_dir, tmp_path):
    settings = Settings(
        FeatureSettings((2, 4), volatility_window=3, return_lags=(7,), horizon=2)
    )
    prices_path = f"{odd_dir}/prices.parquet"
    output_path = str(tmp_path / "features")
    features_df = features.build_features(
        spark, prices_path, output_path, settings=settings
    )
    expected = "daily_return ma2 ma4 rolling_volatility_3 volume_change return_lag_7"
    assert features_df.columns[-6:] == expected.split()


def test_scaling_sweep_reports_runtime_and_cost_per_trial(spark, market_dir):
    rows_per_ticker = Counter(
        row[1] for row in to_tuples(feature_queries.build_features(spark, market_dir))
    )
    first_ten_tickers = ["", *"ABCDE", "EVEN", "F", "FLAT", "G"]
    row_counts = {
        10: sum(rows_per_ticker[ticker] for ticker in first_ten_tickers),
        100: rows_per_ticker.total(),
    }
    timings = to_tuples(feature_queries.feature_scaling_sweep(spark, market_dir))
    expected = [
        (limit, partitions, row_counts[limit])
        for limit in row_counts
        for partitions in (2, 4, 8)
    ]
    assert [row[:3] for row in timings] == expected
    assert all(
        0 < cost == pytest.approx(seconds / 3600 * 0.0835)
        for *_, seconds, cost in timings
    )


def test_scaling_sweep_writes_each_trial_and_rejects_empty_input(
    spark, exports, tmp_path
):
    settings = Settings(
        sweep=SweepSettings(ticker_counts=(1,), partition_counts=(1, 2))
    )
    output_path = str(tmp_path / "trials")
    report_path = str(tmp_path / "timings.csv")
    features.scaling_sweep(spark, exports, output_path, report_path, settings)
    assert [
        spark.read.parquet(str(path)).count() for path in Path(output_path).iterdir()
    ] == [14, 14]
    assert [row["rows"] for row in read_report(report_path)] == ["14", "14"]
    with pytest.raises(ValueError, match="No usable bars"):
        features.scaling_sweep(
            spark, f"{exports}/bare.csv", output_path, report_path, settings
        )
