"""Tests for price adjustment, bar resampling, and point-in-time features and forecasts."""

import math
import random
from datetime import UTC, datetime, time, timedelta

import pandas as pd
import pytest
from tests.market import make_mean_reverting_bars
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    bar,
    connect_duckdb,
    day,
    make_dataframe,
    to_tuples,
    write_parquet,
)
from tickloom import schemas
from tickloom.operators.adjustments import (
    PERIODS_PER_YEAR_BY_INTERVAL,
    adjust_prices,
    resample_bars,
)
from tickloom.plans import backtesting, features, ingest, scoring
from tickloom.queries import features_sql
from tickloom.queries.prices_sql import MERGE_PRICE_UPDATES


def test_adjusted_features_are_unaffected_by_stock_splits(spark, tmp_path):
    def to_unadjusted_bar(row: tuple) -> tuple:
        """Return the bar as traded, given a 2-for-1 split and a later 1-for-3 reverse split."""
        split_factor = (2 if row[0] < day(15) else 1) / (3 if row[0] < day(30) else 1)
        return (
            *row[:2],
            *(price * split_factor for price in row[2:6]),
            row[6],
            row[7] / split_factor,
        )

    def build_features_from_rows(name: str, rows: list[tuple], adjust: bool):
        prices_path = write_parquet(
            tmp_path / f"{name}.parquet", rows, schemas.BARS_SCHEMA
        )
        return features.build_features(
            spark, prices_path, str(tmp_path / name), adjust=adjust
        )

    baseline_bars = make_mean_reverting_bars("A", 0, 45)
    adjusted_df = build_features_from_rows(
        "split", list(map(to_unadjusted_bar, baseline_bars)), adjust=True
    )
    assert (
        assert_same_rows(
            adjusted_df, build_features_from_rows("smooth", baseline_bars, adjust=False)
        )
        == 40
    )


def test_dividend_adjustment_preserves_volume(spark):
    rows = [
        (day(0), "A", 10, 10, 10, 10, 9.5, 7),
        (day(1), "A", 9.5, 9.5, 9.5, 9.5, 9.5, 7),
    ]
    adjusted_df = adjust_prices(make_dataframe(spark, rows, schemas.BARS_SCHEMA))
    assert_same_rows(adjusted_df.select("close", "volume"), [(9.5, 7.0)] * 2)


@pytest.mark.parametrize("interval", PERIODS_PER_YEAR_BY_INTERVAL)
def test_resampled_bars_have_no_lookahead(spark, interval):
    daily_df = make_dataframe(
        spark,
        [bar(offset, "A", offset) for offset in range(-400, 367)],
        schemas.BARS_SCHEMA,
    )
    *complete_bars, partial_bar = sorted(
        to_tuples(resample_bars(daily_df, interval).select("date", "high"))
    )
    assert all(
        date == day(max_offset) for date, max_offset in complete_bars
    ) and partial_bar[0] > day(partial_bar[1])


def test_weekly_sharpe_ratio_is_annualised_over_52_periods(spark, market_dir, tmp_path):
    weekly_path = str(tmp_path / "weekly")
    ingest.restate_prices(
        spark, f"{market_dir}/prices.parquet", weekly_path, interval="week"
    )
    report_df = backtesting.forecast_and_backtest(
        spark, weekly_path, str(tmp_path / "out"), adjust=True
    )
    for row in report_df.collect():
        expected_sharpe = math.sqrt(52) * row.mean_daily_return / row.daily_volatility
        assert row.sharpe_ratio == pytest.approx(expected_sharpe)


def test_latest_liquid_universe_is_written_to_ticker_file(spark, tmp_path):
    ticker_months = [("A", 0, 9), ("A", 31, 1), ("B", 31, 2), ("C", 31, 3)]
    rows = [
        bar(start + n, ticker, close)
        for ticker, start, close in ticker_months
        for n in range(10)
    ]
    prices_path = write_parquet(tmp_path / "prices.parquet", rows, schemas.BARS_SCHEMA)
    tickers_path = tmp_path / "tickers.txt"
    assert (
        ingest.select_liquid_universe(
            spark, prices_path, str(tickers_path), size=2
        ).count()
        == 3
    )
    assert tickers_path.read_text() == "C\nB\n"


def _midnight_after(day_offset: int) -> datetime:
    return datetime.combine(day(day_offset + 1), time(), UTC)


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory) -> str:
    """Write history to day 20, then updates that are early, at the cutoff, late or corrections."""
    rng = random.Random(0)
    folder = tmp_path_factory.mktemp("feed")
    history = []
    feed = []
    delays = [timedelta(hours=-3)] * 4
    delays += [timedelta(0), timedelta(microseconds=1), timedelta(days=3)]
    for ticker, start in (("A", -150), ("B", -150), ("NEW", 24)):
        for offset, row in enumerate(
            make_mean_reverting_bars(ticker, start, 45), start
        ):
            if offset <= 20:
                history.append(row)
                continue
            feed.append((_midnight_after(offset) + rng.choice(delays), *row))
            correction = bar(
                offset - rng.randrange(-1, 25), ticker.lower(), row[5] * 1.01, 500.0
            )
            feed.append((_midnight_after(offset) + rng.choice(delays), *correction))
    write_parquet(folder / "prices.parquet", history, schemas.BARS_SCHEMA)
    update_rows = [(update_id, *update) for update_id, update in enumerate(feed)]
    write_parquet(
        folder / "price_updates.parquet", update_rows * 2, schemas.PRICE_UPDATES_SCHEMA
    )
    return str(folder)


def test_replay_requires_saved_model(spark, feed_dir, tmp_path):
    sources = f"{feed_dir}/prices.parquet", f"{feed_dir}/price_updates.parquet"
    with pytest.raises(FileNotFoundError, match="saved model"):
        scoring.replay_forecasts(spark, *sources, f"{tmp_path}/none", f"{tmp_path}/out")


@pytest.mark.parametrize(
    ("year", "statement"), [(2000, "BUILD_FEATURES"), (2100, "REFRESH_FEATURES")]
)
def test_as_of_features_match_sql_before_and_after_all_updates(
    spark, feed_dir, tmp_path, year, statement
):
    sources = f"{feed_dir}/prices.parquet", f"{feed_dir}/price_updates.parquet"
    features_df = features.build_features_as_of(
        spark, *sources, datetime(year, 1, 1), f"{tmp_path}/out"
    )
    with connect_duckdb(feed_dir) as connection:
        assert_matches_sql(features_df, connection, getattr(features_sql, statement))
