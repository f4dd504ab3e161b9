"""DuckDB SQL for the predictions of the baseline, the only model that requires no training."""

from tickloom.queries.features_sql import FEATURES_WITH_SIDES

TRAIN_BASELINE = f"""
SELECT date, ticker, close, future_return, label,
    baseline_prediction AS prediction, baseline_prediction
FROM ({FEATURES_WITH_SIDES}) WHERE side = 'test'
"""
