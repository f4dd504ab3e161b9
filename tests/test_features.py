"""Example-based and invariant tests for bar cleaning, features and train/test splits."""

import logging

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.market import make_mean_reverting_bars
from tests.support import NAN, assert_same_rows, bar, day, make_dataframe, to_tuples
from tickloom import schemas
from tickloom.operators import adjustments, profiling
from tickloom.operators.bars import clean_bars
from tickloom.operators.features import build_feature_table, with_features
from tickloom.operators.splits import TimeSplit, split_by_fraction, split_by_time
from tickloom.settings import FeatureSettings, SplitSettings

FEATURE_NAMES = FeatureSettings().names


def _make_bars_df(spark, rows):
    return make_dataframe(spark, rows, schemas.BARS_SCHEMA)


def _make_dates_df(spark, day_offsets):
    return make_dataframe(
        spark, [(day(offset),) for offset in day_offsets], "date date"
    )


def test_clean_bars_deduplicates_by_highest_volume_and_is_idempotent(spark):
    raw_rows = [
        bar(0, "abc", 1.0, 9.0),
        bar(0, "ABC", 2.0, 5.0),
        bar(0, "ABC", NAN, 99.0),
    ]
    clean_df = clean_bars(
        _make_bars_df(spark, [*raw_rows, bar(0, "straße", 3.0), bar(0, None, 4.0)])
    )
    assert_same_rows(clean_df, [bar(0, "ABC", 1.0, 9.0), bar(0, "STRASSE", 3.0)])
    assert_same_rows(clean_bars(clean_df), clean_df)


def test_clean_bars_normalizes_schema_and_defaults_adj_close_to_close(spark):
    columns = ("Date", "TICKER", "Open", "High", "Low", "Close", "Volume")
    rows = [
        ("2024-01-01 23:00-05:00", "a", "1", "x", None, " 2.5", "1e2"),
        ("soon", "a", *"11111"),
    ]
    raw_df = make_dataframe(
        spark, rows, ", ".join(f"{column} string" for column in columns)
    )
    assert to_tuples(clean_bars(raw_df)) == [
        (day(0), "A", 1.0, None, None, 2.5, 2.5, 100.0)
    ]
    with pytest.raises(ValueError, match="prices: high, volume$"):
        clean_bars(raw_df.drop("High", "Volume"))


def test_features_match_hand_computed_values(spark):
    closes_and_volumes = [(100.0, 10.0), (110.0, 0.0), (99.0, 20.0), (99.0, 30.0)]
    bars = _make_bars_df(
        spark, [bar(n, "A", *pair) for n, pair in enumerate(closes_and_volumes)]
    )
    features_df = with_features(
        bars, FeatureSettings((3,), volatility_window=3, return_lags=(1,))
    )
    columns = "daily_return volume_change ma3 rolling_volatility_3 return_lag_1 future_return label"
    expected = [
        (None, None, 100.0, None, None, 0.1, 1.0),
        (0.1, -1.0, 105.0, None, None, -0.1, 0.0),
        (-0.1, None, 103.0, 0.141421, 0.1, 0.0, 0.0),
        (0.0, 0.5, 102.666667, 0.1, -0.1, None, 0.0),
    ]
    assert_same_rows(features_df.select(columns.split()), expected, tolerance=1e-6)


@pytest.mark.parametrize("full", [False, True])
@pytest.mark.parametrize("windows", [(1,), (2, 3), (1, 7, 23, 61), (12, 26, 200)])
def test_moving_averages_match_pandas_rolling_mean(spark, windows, full):
    history = make_mean_reverting_bars("A", 0, 80)
    settings = FeatureSettings(windows, full_windows=full)
    features_pdf = (
        with_features(_make_bars_df(spark, history), settings)
        .orderBy("date")
        .toPandas()
    )
    for size in windows:
        expected = features_pdf.close.rolling(
            size, min_periods=size if full else 1
        ).mean()
        np.testing.assert_allclose(features_pdf[f"ma{size}"], expected, rtol=1e-12)


@pytest.mark.parametrize(("full_windows", "kept"), [(False, 24), (True, 10)])
def test_warm_up_rows_are_dropped(spark, full_windows, kept):
    bars = _make_bars_df(spark, make_mean_reverting_bars("A", 1, 30))
    assert (
        build_feature_table(bars, FeatureSettings(full_windows=full_windows)).count()
        == kept
    )


def test_features_do_not_depend_on_future_bars_or_other_tickers(spark):
    def build_ticker_a_features(rows):
        df = build_feature_table(_make_bars_df(spark, rows)).where("ticker = 'A'")
        return df.where(col("date") <= day(40)).select(
            "date", "baseline_prediction", *FEATURE_NAMES
        )

    all_bars = [
        *make_mean_reverting_bars("A", 0, 60),
        *make_mean_reverting_bars("B", 0, 60),
    ]
    assert (
        assert_same_rows(
            build_ticker_a_features(all_bars),
            build_ticker_a_features(make_mean_reverting_bars("A", 0, 40)),
        )
        == 35
    )


@pytest.mark.parametrize(
    "settings", [FeatureSettings(), FeatureSettings(return_lags=(30,))]
)
def test_lookback_covers_all_feature_windows(spark, settings):
    def build_latest_features(rows):
        return build_feature_table(_make_bars_df(spark, rows), settings).where(
            col("date") == day(60)
        )

    history = make_mean_reverting_bars("A", 0, 60)
    assert (
        assert_same_rows(
            build_latest_features(history[-settings.lookback :]),
            build_latest_features(history),
        )
        == 1
    )


def test_adjust_prices_corrects_for_stock_splits(spark):
    pre_split_rows = [
        (day(n), "A", 10.0, 12.0, 8.0, 10.0, [None, 5.0, None][n], 1.0)
        for n in range(3)
    ]
    bars = _make_bars_df(spark, [*pre_split_rows, bar(3, "A", 5.5)])
    assert_same_rows(
        adjustments.find_unadjusted_splits(bars), [("A", day(3), 2.0, -0.45, 0.1)]
    )
    adjusted_df = adjustments.adjust_prices(bars)
    assert_same_rows(
        adjusted_df.select("high", "close"), [(6.0, 5.0)] * 3 + [(5.5, 5.5)]
    )
    assert adjustments.find_unadjusted_splits(adjusted_df).isEmpty()


@pytest.mark.parametrize(("dates", "training_dates"), [(10, 9), (3, 2), (100, 81)])
def test_split_by_fraction_counts_distinct_dates_not_rows(spark, dates, training_dates):
    dates_df = _make_dates_df(spark, [*range(dates), *[0] * 500])
    assert split_by_fraction(dates_df, 0.8).cut == day(training_dates - 1)


def test_split_by_fraction_requires_three_distinct_dates(spark):
    with pytest.raises(ValueError, match="three distinct dates"):
        split_by_time(_make_dates_df(spark, [5, 6, 6]))
    assert split_by_time(_make_dates_df(spark, [0, 1])).cut == day(0)


@pytest.mark.parametrize("first", [-9, 1])
def test_cutoff_falls_back_with_warning_when_train_or_test_is_empty(
    spark, caplog, first
):
    with caplog.at_level(logging.WARNING):
        split = split_by_time(_make_dates_df(spark, range(first, first + 10)))
    assert (split.train.count(), split.test.count()) == (9, 1)
    assert f"falling back to {day(first + 8)}" in caplog.text


def test_unset_cutoff_splits_by_fraction_without_warning(spark, caplog):
    split = split_by_time(_make_dates_df(spark, range(-5, 5)), SplitSettings(None, 0.5))
    assert split.cut == day(0) and not caplog.text


def test_scaling_rejects_lookahead_features(spark):
    with pytest.raises(ValueError, match="future_return"):
        profiling.with_scaled_features(
            TimeSplit(_make_dates_df(spark, [0]), day(0)), ["future_return"]
        )


def test_ks_distance_is_exact_when_maximum_falls_within_one_bin(spark):
    rng = np.random.default_rng(2)
    train, test = 100 + 1e-4 * rng.random(400), 100 + 1e-4 * rng.random(300) ** 2
    rows = [(day(0), value, 7.0) for value in train] + [
        (day(1), value, 7.0) for value in test
    ]
    split = TimeSplit(
        make_dataframe(spark, rows, "date date, narrow double, constant double"), day(0)
    )
    train, test = train.round(8), test.round(8)
    ks_distance = max(
        abs(np.mean(train <= x) - np.mean(test <= x)) for x in (*train, *test)
    )
    drift = profiling.feature_drift(split, ["narrow", "constant"])
    assert_same_rows(
        drift.select("feature", "ks_distance"),
        [("narrow", ks_distance), ("constant", 0.0)],
    )
