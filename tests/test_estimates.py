"""Validate approximate and numerical results against exact reference values."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.brute_force import FEATURES, query_duckdb
from tests.support import assert_same_rows, bar, day, make_dataframe, to_tuples
from tickloom import schemas
from tickloom.operators.bootstrap import bootstrap_sharpe
from tickloom.operators.evaluation import (
    binned_area_under_roc,
    compute_forecast_metrics,
)
from tickloom.operators.quality import compute_ticker_coverage
from tickloom.operators.sketches import MAX_SKETCHES_SETTING, sketch_values
from tickloom.queries import backtests, evaluation, features, prices, risk
from tickloom.queries.backtests_sql import BACKTEST_POSITIONS
from tickloom.queries.risk_sql import PORTFOLIO_EQUITY


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_binned_auc_approximates_exact_auc(spark, data_dir):
    scores_sql = """
        SELECT run_id, model, label, raw_prediction[2] AS score FROM predictions
        WHERE label IN (0, 1) AND isfinite(score)
    """
    expected = []
    for run_key, rows in query_duckdb(data_dir, scores_sql).groupby(
        ["run_id", "model"]
    ):
        auc = brute_force.area_under_roc(rows.label, rows.score)
        expected.append((*run_key, sum(rows.label == 1), sum(rows.label == 0), auc))
    assert_same_rows(
        evaluation.binned_roc_auc(spark, data_dir), expected, tolerance=0.0015
    )


@pytest.fixture
def two_sketches_per_merge(spark):
    spark.conf.set(MAX_SKETCHES_SETTING, "2")
    yield
    spark.conf.unset(MAX_SKETCHES_SETTING)


def test_sketch_merge_respects_max_sketches(spark, two_sketches_per_merge):
    sketches = sketch_values(
        spark.range(1000, numPartitions=10), [], {"x": col("id")}, 50
    )
    assert to_tuples(sketches.select("row_count")) == [(200,)] * 5


def test_single_model_score_ranking_is_partitioned_by_slice(spark, tiny_slices, capsys):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 2, 60) * 1.0
    probabilities = rng.random(60).round(1)
    rows = [
        ("m", label, 1.0, [1 - p_up, p_up], [0.0, p_up])
        for label, p_up in zip(labels, probabilities)
    ]
    score_schema = "probability array<double>, raw_prediction array<double>"
    predictions = make_dataframe(
        spark, rows, f"model string, label double, prediction double, {score_schema}"
    )
    metrics_df = compute_forecast_metrics(predictions, ["model"]).select(
        "area_under_roc", "brier_score"
    )
    expected = brute_force.area_under_roc(labels, probabilities), np.mean(
        (probabilities - labels) ** 2
    )
    assert_same_rows(metrics_df, [expected])
    metrics_df.explain()
    assert "hashpartitioning(_slice" in capsys.readouterr().out


def test_binned_auc_handles_outliers_ties_and_class_imbalance(
    spark, two_sketches_per_merge
):
    rng = np.random.default_rng(1)
    labels = (rng.random(60_000) < 0.01) * 1.0
    scores = np.where(
        rng.random(60_000) < 0.4, 0.0, (rng.standard_cauchy(60_000) + labels) ** 9
    )
    rows = [(label, [0.0, score]) for label, score in zip(labels, scores)]
    predictions = make_dataframe(
        spark, rows, "label double, raw_prediction array<double>"
    ).repartition(5)
    estimate = binned_area_under_roc(predictions, keys=[]).first().area_under_roc
    assert estimate == pytest.approx(
        brute_force.area_under_roc(labels, scores), abs=0.0015
    )


def test_approx_quantiles_are_within_rank_tolerance(
    spark, data_dir, two_sketches_per_merge
):
    rows = query_duckdb(data_dir)
    rows_by_month = dict(
        list(rows.groupby(rows.date.map(lambda date: date.replace(day=1))))
    )
    quantiles = features.approx_feature_quantiles(spark, data_dir).toPandas()
    assert len(quantiles) == len(rows_by_month) * len(FEATURES) * 7
    for month, feature, percentile, count, value in quantiles.itertuples(index=False):
        values = rows_by_month[month][feature]
        rank_tolerance = 0.001 * count + 1
        min_rank = (values < value - 1e-9).sum() + 1
        max_rank = (values <= value + 1e-9).sum()
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )
    grouped_quantiles = quantiles.sort_values("percentile").groupby(
        ["month_start", "feature"]
    )
    assert grouped_quantiles.value.is_monotonic_increasing.all()


def test_ticker_coverage_approximates_distinct_count(spark, data_dir):
    counts_sql = """
        SELECT period, count(*) AS row_count, count(DISTINCT upper(ticker)) AS tickers
        FROM (
            SELECT *, unnest([strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
            FROM prices WHERE date IS NOT NULL AND ticker IS NOT NULL AND isfinite(close)
        ) GROUP BY period ORDER BY period
    """
    estimates = (
        prices.approx_ticker_coverage(spark, data_dir).orderBy("period").toPandas()
    )
    exact = query_duckdb(data_dir, counts_sql)
    pd.testing.assert_frame_equal(
        estimates.drop(columns="tickers"), exact.drop(columns="tickers")
    )
    np.testing.assert_allclose(estimates.tickers, exact.tickers, rtol=0.03)


def test_ticker_coverage_deduplicates_tickers_across_months(spark):
    rows = [bar(0, f"T{i}", 1.0) for i in range(40_000)]
    rows += [bar(31, f"T{i}", 1.0) for i in range(20_000, 60_000)]
    estimates = dict(
        to_tuples(
            compute_ticker_coverage(
                make_dataframe(spark, rows, schemas.BARS_SCHEMA)
            ).drop("row_count")
        )
    )
    exact = {"2024-01": 40_000, "2024-02": 40_000, "2024": 60_000, "all": 60_000}
    assert estimates == pytest.approx(exact, rel=0.03)


def test_final_equity_equals_initial_capital_at_break_even_cost(spark, data_dir):
    runs = query_duckdb(data_dir, BACKTEST_POSITIONS).groupby(["run_id", "model"])

    def compute_final_equity(run_key: list, cost: float) -> float:
        rows = runs.get_group(tuple(run_key))
        net_returns = rows.prediction * rows.buy_hold_return - cost * rows.trade_size
        return (1 + net_returns.groupby(rows.date).mean()).clip(lower=0).prod()

    solutions = to_tuples(backtests.break_even_cost(spark, data_dir))
    assert len(solutions) == len(runs) and "solved" in {row[2] for row in solutions}
    for *run_key, status, gross_equity, cost in solutions:
        assert gross_equity == pytest.approx(compute_final_equity(run_key, 0))
        if gross_equity <= 1 + 1e-9:
            assert (status, cost) == ("unprofitable", None)
        elif compute_final_equity(run_key, 1) > 1:
            assert (status, cost) == ("always_profitable", None)
        else:
            assert status == "solved" and compute_final_equity(
                run_key, cost
            ) == pytest.approx(1, abs=1e-12)


def _sharpe_ratios(samples: np.ndarray) -> np.ndarray:
    stddev = np.where(np.ptp(samples, axis=1) > 0, samples.std(axis=1, ddof=1), np.inf)
    return math.sqrt(252) * samples.mean(axis=1) / stddev


def test_bootstrap_bounds_match_larger_reference_bootstrap(spark, data_dir):
    series = query_duckdb(data_dir, PORTFOLIO_EQUITY).groupby(["series_id", "strategy"])
    intervals = to_tuples(risk.bootstrap_sharpe_interval(spark, data_dir))
    assert len(intervals) == len(series)
    rng = np.random.default_rng(0)
    for *key, periods, sharpe, lower, upper in intervals:
        returns = series.get_group(tuple(key)).r.to_numpy()
        assert periods == len(returns)
        if periods < 30:
            assert lower is None and upper is None
            continue
        assert sharpe == pytest.approx(_sharpe_ratios(returns[None])[0])
        resampled_sharpes = _sharpe_ratios(rng.choice(returns, (10_000, periods)))
        limits = np.percentile(resampled_sharpes, [0.5, 5.5, 94.5, 99.5]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert limits[0] <= lower <= limits[1] and limits[2] <= upper <= limits[3]


def test_bootstrap_bounds_do_not_depend_on_row_order(spark, odd_dir):
    returns = spark.read.parquet(os.path.join(odd_dir, "portfolio_returns.parquet"))
    shuffled_df = returns.union(returns.where(returns.date > day(9))).repartition(5)
    assert_same_rows(
        bootstrap_sharpe(shuffled_df), bootstrap_sharpe(returns), tolerance=1e-12
    )
