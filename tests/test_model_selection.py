"""Check tuning, feature selection and validation against a brute-force fit of each model."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from tests.brute_force import fit_reference_model, query_duckdb
from tests.support import assert_same_rows
from tickloom.queries import backtests
from tickloom.queries.inputs import create_outputs_with_features


@pytest.fixture(scope="module")
def rows(market_dir) -> pd.DataFrame:
    return query_duckdb(market_dir)


@pytest.fixture(scope="module")
def train(rows) -> pd.DataFrame:
    return rows[rows.side == "train"]


@pytest.fixture(scope="module")
def fit_and_validation(train) -> tuple[pd.DataFrame, pd.DataFrame]:
    dates = sorted(set(train.date))
    fit_mask = train.date <= dates[int(0.8 * len(dates))]
    return train[fit_mask], train[~fit_mask]


@pytest.fixture(scope="module")
def folds(rows) -> list:
    """Return (start, train rows, test rows, test probabilities) per quarter after the first four."""
    quarters = pd.to_datetime(rows.date).dt.to_period("Q").dt.start_time.dt.date
    fold_starts = sorted(set(quarters))[4:]
    splits = [
        (start, rows[quarters < start], rows[quarters == start])
        for start in fold_starts
    ]
    return [
        (start, train_pdf, test_pdf, fit_reference_model(train_pdf).chances(test_pdf))
        for start, train_pdf, test_pdf in splits
    ]


def test_walk_forward_predictions_are_backtested_as_one_run(spark, market_dir, folds):
    positions = pd.concat(
        test_pdf.assign(held=1.0 * (probabilities > 0.5))
        for _, _, test_pdf, probabilities in folds
    )
    positions = positions.dropna(subset="future_return").sort_values("date")
    trade_sizes = (
        positions.held - positions.groupby("ticker").held.shift(fill_value=0)
    ).abs()
    daily_returns = (
        (positions.held * positions.future_return - 0.001 * trade_sizes)
        .groupby(positions.date)
        .mean()
    )
    report = backtests.walk_forward_backtest(spark, market_dir)
    model_report = report.where(report.strategy == "model_long_cash")
    metrics_df = model_report.select("periods", "prediction_rows", "cumulative_return")
    assert_same_rows(
        metrics_df,
        [(len(daily_returns), len(positions), (1 + daily_returns).prod() - 1)],
    )
