"""Validate fitted models against brute-force reference models and held-out data."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from tests.brute_force import fit_reference_model, query_duckdb
from tests.support import day, write_parquet
from tickloom.plans.backtesting import run_backtest
from tickloom.queries import streams
from tickloom.queries.features_sql import REFRESH_FEATURES, indicators_sql
from tickloom.queries.inputs import create_outputs_with_features
from tickloom.queries.prices_sql import MERGE_PRICE_UPDATES
from tickloom.settings import ForestSettings, Settings

JOIN_KEYS = ["ticker", "date"]
TRAINED_MODEL_NAMES = ["logistic_regression", "random_forest"]
SMALL_FOREST_SETTINGS = Settings(forest=ForestSettings(trees=5, max_depth=3))


@pytest.fixture(scope="module")
def features(spark, market_dir) -> str:
    return create_outputs_with_features(spark, market_dir).features


def _sides(data_dir: str):
    rows = query_duckdb(data_dir)
    return rows[rows.side == "train"], rows[rows.side == "test"]


def _join_with_expected(actual_df, expected_pdf):
    joined_pdf = expected_pdf.merge(
        actual_df.toPandas(),
        "outer",
        on=JOIN_KEYS,
        suffixes=("", "_got"),
        validate="1:1",
    )
    assert len(joined_pdf) == len(expected_pdf) == actual_df.count() > 0
    return joined_pdf


def test_streaming_inference_scores_latest_bar_per_updated_ticker(spark, market_dir):
    merged_pdf = query_duckdb(market_dir, indicators_sql(MERGE_PRICE_UPDATES))
    updated_pdf = merged_pdf[
        merged_pdf.ticker.isin(merged_pdf.ticker[merged_pdf.change != "kept"])
    ]
    latest_pdf = updated_pdf[updated_pdf.label_date.isna()]
    rows = _join_with_expected(
        streams.stream_model_inference(spark, market_dir), latest_pdf
    )
    assert (
        set(rows.ticker[~rows.is_scored])
        == set(rows.ticker[rows.prediction.isna()])
        == {"TINY"}
    )
    expected_probabilities = fit_reference_model(_sides(market_dir)[0]).chances(rows)
    np.testing.assert_allclose(rows.probability_up, expected_probabilities, atol=1e-4)
