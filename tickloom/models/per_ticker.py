"""Fit one logistic regression per ticker, locally in the task that holds the ticker's history."""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from tickloom.models.newton import NewtonSearch, build_design_matrix, compute_loss_terms
from tickloom.numpy_tasks import as_matrix, register_pickle_by_value, sigmoid
from tickloom.operators.splits import TimeSplit
from tickloom.settings import Settings

_REPORT_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "train_rows": pa.int64(),
        "test_rows": pa.int64(),
        "objective": pa.float64(),
        "brier_score": pa.float64(),
        "accuracy": pa.float64(),
        "baseline_accuracy": pa.float64(),
    }
)


def _fit_and_score(
    train_features: np.ndarray,
    labels: np.ndarray,
    test_features: np.ndarray,
    params: dict,
) -> tuple[float, np.ndarray]:
    """Fit a model and return its penalised training loss and predicted test probabilities."""
    means = train_features.mean(axis=0)
    stddevs = train_features.std(axis=0, ddof=1) * (np.ptp(train_features, axis=0) > 0)
    design_matrix = build_design_matrix(train_features, means, stddevs)
    solver = NewtonSearch(
        len(means), labels.mean(), params["reg_param"], params["elastic_net"]
    )
    for _ in range(params["max_iterations"]):
        solver.advance(
            compute_loss_terms(design_matrix, labels, solver.trial) / len(labels)
        )
        if solver.done:
            break
    return solver.objective, sigmoid(
        build_design_matrix(test_features, means, stddevs) @ solver.weights
    )


def _evaluate_ticker(
    history: pa.Table, feature_cols: list[str], min_train_rows: int, params: dict
) -> dict:
    """Return one ticker's report row, omitting metrics that have insufficient data."""
    features = as_matrix(history.select(feature_cols))
    labels, baseline = as_matrix(history.select(["label", "baseline_prediction"])).T
    is_test = history["is_test"].to_numpy()
    is_valid = np.isfinite(features).all(axis=1) & np.isfinite(labels)
    train_mask = is_valid & ~is_test
    test_mask = is_valid & is_test
    row = {
        "ticker": history["ticker"][0].as_py(),
        "train_rows": np.sum(~is_test),
        "test_rows": np.sum(is_test),
    }
    if test_mask.any():
        row["baseline_accuracy"] = np.mean(baseline[test_mask] == labels[test_mask])
    if train_mask.sum() < min_train_rows or len(np.unique(labels[train_mask])) < 2:
        return row
    row["objective"], probabilities = _fit_and_score(
        features[train_mask], labels[train_mask], features[test_mask], params
    )
    if test_mask.any():
        row["brier_score"] = np.mean((probabilities - labels[test_mask]) ** 2)
        row["accuracy"] = np.mean((probabilities > 0.5) == labels[test_mask])
    return row


def evaluate_per_ticker_models(
    split: TimeSplit, min_train_rows: int = 100, settings: Settings = Settings()
) -> DataFrame:
    """Report each ticker model's training loss and test metrics, plus the trend baseline's accuracy.

    No model is fitted for a ticker with too few training rows or only one class. The feature table
    has one row per ticker and date, so group size is bounded by the number of dates.
    """
    # Pass built-in types to the tasks so executors do not need to import the settings classes.
    feature_cols = list(settings.inputs)
    params = asdict(settings.logistic)

    def evaluate_group(history: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_evaluate_ticker(history, feature_cols, min_train_rows, params)],
            _REPORT_SCHEMA,
        )

    is_test = (col("date") > split.cut).alias("is_test")
    df = split.rows.select(
        "ticker", "label", "baseline_prediction", is_test, *feature_cols
    )
    return df.groupBy("ticker").applyInArrow(
        evaluate_group, from_arrow_schema(_REPORT_SCHEMA)
    )


register_pickle_by_value(__name__)
