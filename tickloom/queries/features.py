"""Queries that build, split and profile the feature table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import profiling
from tickloom.operators.features import build_feature_table, with_features
from tickloom.operators.splits import split_by_fraction, split_by_time
from tickloom.plans import features as jobs
from tickloom.plans.updates import store_history
from tickloom.queries.inputs import (
    bars,
    closes,
    materialize_features,
    split_feature_rows,
    create_output_paths,
    table_path,
)
from tickloom.settings import FeatureSettings, Settings, SplitSettings, SweepSettings
from tickloom.sources.scratch import materialize, scratch_folder

MODEL_FEATURES = FeatureSettings().names

LONG_WINDOWS = FeatureSettings(
    moving_averages=(50, 200),
    volatility_window=60,
    return_lags=(1, 10),
    horizon=5,
    null_unknown_labels=True,
)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table used by all models: indicators, label and trend signal per bar."""
    return jobs.build_features(
        spark, table_path(data_dir, "prices"), create_output_paths(spark).features
    )


def build_features_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from CSV exports, the fallback when no raw Parquet exists yet."""
    paths = create_output_paths(spark)
    csv_path = table_path(data_dir, "price_files")
    return jobs.build_features(
        spark, paths.raw_parquet, paths.features, fallback_csv=csv_path
    )


def custom_window_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = LONG_WINDOWS
) -> DataFrame:
    """Compute indicators and labels for every bar with custom windows, lags and horizon."""
    change_columns = ("daily_return", "volume_change")
    rolling_columns = (name for name in settings.names if name not in change_columns)
    features_df = with_features(closes(spark, data_dir), settings)
    return features_df.withColumnRenamed("baseline_prediction", "trend_signal").select(
        "date",
        "ticker",
        "close",
        *change_columns,
        *rolling_columns,
        "future_return",
        "label",
        "trend_signal",
    )


def full_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, requiring a complete window for every rolling feature."""
    return build_feature_table(
        bars(spark, data_dir), FeatureSettings(full_windows=True)
    )


def refresh_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, then incrementally refresh the rows affected by price updates."""
    bars_path = scratch_folder(spark, "bars")
    features_path = create_output_paths(spark).features
    store_history(spark, table_path(data_dir, "prices"), bars_path)
    jobs.build_features(spark, bars_path, features_path, by_period=True)
    return jobs.refresh_features(
        spark, table_path(data_dir, "price_updates"), bars_path, features_path
    )


def features_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2025, 1, 31, 21, 6, tzinfo=UTC),
) -> DataFrame:
    """Build the point-in-time feature table as of ``instant``, excluding later corrections."""
    source_paths = table_path(data_dir, "prices"), table_path(data_dir, "price_updates")
    return jobs.build_features_as_of(
        spark, *source_paths, instant, create_output_paths(spark).features
    )


def feature_scaling_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark feature job time and cost by ticker and partition count, for cluster sizing."""
    settings = Settings(
        sweep=SweepSettings(ticker_counts=(10, 100), partition_counts=(2, 4, 8))
    )
    prices_path = table_path(data_dir, "prices")
    paths = create_output_paths(spark)
    timings = jobs.scaling_sweep(
        spark, prices_path, f"{paths.root}/sweep", paths.timings, settings
    )
    return timings.drop("engine").withColumnRenamed("rows", "row_count")


def _materialize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = build_feature_table(closes(spark, data_dir)).select(
        "date", "ticker", "label"
    )
    return materialize(labels, "labels")


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rows to train or test by the configured cutoff, or a fallback if either is empty."""
    return split_by_time(_materialize_labels(spark, data_dir)).with_sides()


def fraction_split(
    spark: SparkSession, data_dir: str, fraction: float = SplitSettings.train_fraction
) -> DataFrame:
    """Summarize the train/test split that assigns ``fraction`` of the dates to training."""
    return split_by_fraction(_materialize_labels(spark, data_dir), fraction).describe()


def purged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split by time, purging training labels that use test prices; unknown labels are not 0."""
    columns = ["date", "ticker", "label_date", "future_return", "label"]
    settings = FeatureSettings(null_unknown_labels=True)
    labels = build_feature_table(
        closes(spark, data_dir), settings, extra=["label_date"]
    ).select(*columns)
    return (
        split_by_time(materialize(labels, "labels"))
        .with_purged_sides()
        .select(*columns, "side")
    )


def scale_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors and scale them using training-period statistics only."""
    vectors = profiling.with_scaled_features(
        split_feature_rows(spark, data_dir), MODEL_FEATURES
    )
    return vectors.select("date", "ticker", "side", "label", "features")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's distribution drift between the training and test periods."""
    return profiling.feature_drift(split_feature_rows(spark, data_dir), MODEL_FEATURES)


def feature_rank_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's daily cross-sectional rank correlation with the forward return."""
    return profiling.compute_rank_correlation(
        materialize_features(spark, data_dir), MODEL_FEATURES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly quantiles of each feature to detect outliers and drift."""
    return profiling.compute_monthly_quantiles(
        build_feature_table(closes(spark, data_dir)), MODEL_FEATURES
    )
