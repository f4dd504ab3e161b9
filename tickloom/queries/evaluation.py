"""Queries that evaluate the predictions saved by earlier runs."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import evaluation
from tickloom.operators.backtest import clean_predictions
from tickloom.plans import scoring
from tickloom.queries.inputs import create_output_paths, table, table_path


def evaluate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, class-weighted F1 and exact ROC AUC for each run and model."""
    predictions_path = table_path(data_dir, "predictions")
    metrics = scoring.evaluate_predictions(
        spark, predictions_path, create_output_paths(spark).metrics_log
    )
    return metrics.select(
        "run_id", "model", "test_rows", "accuracy", "f1", "area_under_roc"
    )


def binned_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ROC AUC for each run and model from binned scores."""
    return evaluation.binned_area_under_roc(table(spark, data_dir, "predictions"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve, with precision, pooling predictions across runs."""
    return evaluation.roc_curve(table(spark, data_dir, "predictions"))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with the observed rate of price increases."""
    return evaluation.calibration_table(table(spark, data_dir, "predictions"))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute agreement and McNemar's statistic per run and model pair on shared bars."""
    return evaluation.model_agreement(
        clean_predictions(table(spark, data_dir, "predictions"))
    )
