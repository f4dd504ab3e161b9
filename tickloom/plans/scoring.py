"""Jobs for batch inference with a saved model and for evaluating saved predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.classification import positive_class_value
from tickloom.models import recurrent
from tickloom.models.classifiers import load_model, predict, with_predictions
from tickloom.operators import evaluation
from tickloom.operators import updates as rules
from tickloom.operators.bars import deduplicate_closes
from tickloom.operators.features import build_feature_table, with_features
from tickloom.operators.replay import replay_nightly_indicators
from tickloom.plans.features import read_features
from tickloom.plans.ingest import read_usable_bars
from tickloom.schemas import BAR_KEY, get_run_key_columns
from tickloom.settings import Settings
from tickloom.sources.filesystem import exists
from tickloom.sources.metrics_log import append_metrics
from tickloom.sources.predictions import read_predictions
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_parquet, overwrite_parquet


def score_features(
    spark: SparkSession,
    features: str,
    saved_model: str,
    output: str,
    after: date | None = None,
) -> DataFrame:
    """Score stored features with a saved model, optionally only for dates later than ``after``."""
    features_df = read_features(spark, features)
    if exists(spark, f"{saved_model}/{recurrent.MODEL_FILE}"):
        sequence_model = recurrent.SequenceModel.load(spark, saved_model)
        return overwrite_parquet(sequence_model.predict(features_df, after), output)
    model = load_model(spark, saved_model)
    if after is not None:
        features_df = features_df.where(col("date") > after)
    return overwrite_parquet(predict(model, features_df), output)


def _read_history_and_updates(
    spark: SparkSession, history: str, updates: str, output: str
) -> tuple[DataFrame, date, DataFrame]:
    """Return the deduplicated historical closes, their latest date and the valid updates."""
    history_df = read_usable_bars(spark, history, output)
    history_end = history_df.agg(F.max("date")).first()[0]
    if history_end is None:
        raise ValueError(f"No usable bars at {history}")
    updates_df = rules.filter_usable_updates(
        read_parquet(spark, updates, "price updates")
    )
    return deduplicate_closes(history_df), history_end, updates_df


def score_new_bars(
    spark: SparkSession,
    history: str,
    updates: str,
    saved_model: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Use a saved model to score feed bars dated after the latest historical bar.

    Lookback windows use the history with feed corrections applied. Input tables are not modified.
    """
    model = load_model(spark, saved_model)
    closes, history_end, updates_df = _read_history_and_updates(
        spark, history, updates, output
    )
    merged = rules.upsert_versions(rules.to_initial_versions(closes), updates_df)
    recent_bars = rules.get_bars_with_lookback(
        merged, history_end, settings.features.lookback
    )
    features_df = build_feature_table(recent_bars, settings.features).where(
        col("date") > history_end
    )
    return overwrite_parquet(predict(model, features_df), output)


def replay_forecasts(
    spark: SparkSession,
    history: str,
    updates: str,
    saved_model: str,
    output: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Replay the feed and write a saved model's nightly point-in-time forecasts.

    Each row also has the probability recomputed with all later corrections and the realized return.
    """
    model = load_model(spark, saved_model)
    features = settings.features
    closes, history_end, updates_df = _read_history_and_updates(
        spark, history, updates, output
    )
    closes = materialize(
        rules.get_latest_bars(closes, features.lookback), "recent-closes"
    )
    nightly_features = replay_nightly_indicators(
        closes, updates_df, history_end, features
    ).dropna(subset=features.names)
    probability_up = positive_class_value("probability")
    point_in_time_df = with_predictions(model, nightly_features).select(
        *BAR_KEY, "close", probability_up.alias("probability_up"), "prediction"
    )
    merged = rules.upsert_versions(rules.to_initial_versions(closes), updates_df)
    corrected_features = with_features(merged, features).where(
        col("date") > history_end
    )
    hindsight_df = with_predictions(model, corrected_features).select(
        *BAR_KEY, probability_up.alias("hindsight_probability"), "future_return"
    )
    return overwrite_parquet(point_in_time_df.join(hindsight_df, list(BAR_KEY)), output)


def evaluate_predictions(
    spark: SparkSession, predictions: str, metrics_log: str
) -> DataFrame:
    """Evaluate saved predictions per run and model, and append the results to the metrics log."""
    df = read_predictions(spark, predictions)
    return append_metrics(
        evaluation.evaluate_predictions(df, get_run_key_columns(df)), metrics_log
    )
