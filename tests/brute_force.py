"""Brute-force reference implementations of the models and estimators."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from tests.support import connect_duckdb
from tickloom.queries.features_sql import FEATURES_WITH_SIDES
from tickloom.settings import FeatureSettings

FEATURES = list(FeatureSettings().names)


def query_duckdb(data_dir: str, sql: str = FEATURES_WITH_SIDES) -> pd.DataFrame:
    """Run a query in DuckDB. By default, return the feature rows with their split assignment."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pandas()


@dataclass
class ReferenceLogisticModel:
    deviations: pd.Series
    intercept: float
    weights: pd.Series
    objective: float

    def chances(self, df: pd.DataFrame) -> pd.Series:
        scaled = df[self.weights.index] / self.deviations.replace(0, np.inf)
        return 0.5 + 0.5 * np.tanh((self.intercept + scaled @ self.weights) / 2)


def fit_reference_model(
    df: pd.DataFrame,
    feature_cols=FEATURES,
    reg_param: float = 0.01,
    elastic_net: float = 0.0,
) -> ReferenceLogisticModel:
    """Minimize the regularized log loss by proximal gradient descent until convergence."""
    features = df[feature_cols]
    labels = df["label"].to_numpy()
    std_devs = features.std() * (features.nunique() > 1)
    scaled = features / std_devs.replace(0, np.inf)
    design = np.column_stack([np.ones(len(df)), scaled - scaled.mean()])
    penalty = np.array([0.0] + [reg_param] * len(feature_cols))
    lasso = penalty * elastic_net
    ridge = penalty * (1 - elastic_net)
    step = 1 / (np.linalg.norm(design, 2) ** 2 / len(df) / 4 + reg_param)
    weights = np.zeros(design.shape[1])
    prev_weights = np.inf
    while np.abs(weights - prev_weights).max() > 1e-10:
        errors = 0.5 + 0.5 * np.tanh(design @ weights / 2) - labels
        updated = weights - step * (design.T @ errors / len(df) + ridge * weights)
        weights, prev_weights = (
            np.sign(updated) * np.maximum(np.abs(updated) - step * lasso, 0),
            weights,
        )
    log_odds = design @ weights
    loss = np.mean(np.logaddexp(0, log_odds) - labels * log_odds)
    return ReferenceLogisticModel(
        std_devs,
        weights[0] - scaled.mean() @ weights[1:],
        pd.Series(weights[1:], feature_cols),
        loss + lasso @ np.abs(weights) + ridge @ weights**2 / 2,
    )


def area_under_roc(labels, scores) -> float | None:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    pos = scores[labels == 1, None]
    neg = scores[None, labels == 0]
    return np.mean((pos > neg) + (pos == neg) / 2) if pos.size and neg.size else None


def brier_score(df: pd.DataFrame, probabilities: pd.Series) -> float:
    return np.mean((probabilities - df["label"]) ** 2)


def accuracy(df: pd.DataFrame, probabilities: pd.Series) -> float:
    return np.mean((probabilities > 0.5) == df["label"])
