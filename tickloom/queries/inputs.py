"""Helpers for reading raw input tables and building the derived tables shared by queries."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.classifiers import fit_model, save_model
from tickloom.operators.bars import clean_bars, clean_closes
from tickloom.operators.features import build_feature_table
from tickloom.operators.splits import TimeSplit, split_by_time
from tickloom.plans.features import build_features
from tickloom.plans.outputs import OutputPaths
from tickloom.settings import LOGISTIC_REGRESSION
from tickloom.sources.scratch import materialize, scratch_folder
from tickloom.sources.tables import read_parquet
from tickloom.task_sizes import bounded_tasks


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def download_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "downloads"), table_path(data_dir, "download_rows")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), f"{name} table")


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``prices`` and return the cleaned bars."""
    return clean_bars(table(spark, data_dir, "prices"))


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``prices`` and return the close and volume of each cleaned bar."""
    return clean_closes(table(spark, data_dir, "prices"))


def create_output_paths(spark: SparkSession) -> OutputPaths:
    """Return output paths under a new scratch directory for one query's jobs."""
    return OutputPaths(scratch_folder(spark, "query"))


def create_outputs_with_features(spark: SparkSession, data_dir: str) -> OutputPaths:
    """Build the feature table from ``prices`` in a new output directory and return its paths."""
    paths = create_output_paths(spark)
    build_features(spark, table_path(data_dir, "prices"), paths.features)
    return paths


def materialize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize labels and features from ``prices`` for queries that read them repeatedly."""
    features_df = build_feature_table(closes(spark, data_dir)).drop("close", "volume")
    with bounded_tasks(spark, table_path(data_dir, "prices")):
        return materialize(features_df, "features")


def split_feature_rows(spark: SparkSession, data_dir: str) -> TimeSplit:
    """Materialize the features and split them by date into training and test sets."""
    return split_by_time(materialize_features(spark, data_dir))


def train_and_save_default_model(spark: SparkSession, data_dir: str) -> str:
    """Fit a logistic regression on the ``prices`` training set, save it and return its path."""
    model_path = create_output_paths(spark).model(LOGISTIC_REGRESSION)
    save_model(
        fit_model(LOGISTIC_REGRESSION, split_feature_rows(spark, data_dir).train),
        model_path,
    )
    return model_path
