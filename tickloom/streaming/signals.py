"""Streaming jobs that publish each ticker's latest trend signal or model forecast.

Bars are inserted and updated but never deleted, so a bar that has left the lookback window of a
ticker's latest bar can never re-enter it. The state therefore only needs that window, a few dozen
bars per ticker. Each batch appends its bars and signals and looks up only the affected tickers.
Obsolete rows are removed during compaction.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.classification import positive_class_value
from tickloom.models.classifiers import load_model, with_predictions
from tickloom.operators.bars import deduplicate_closes
from tickloom.operators.features import compute_latest_indicators
from tickloom.operators.updates import (
    to_initial_versions,
    get_latest_bars,
    get_latest_versions,
    filter_usable_updates,
)
from tickloom.plans.ingest import read_usable_bars
from tickloom.schemas import PRICE_UPDATES_SCHEMA
from tickloom.settings import Settings
from tickloom.sources.partitioned import (
    PartitionLayout,
    PartitionedTable,
    is_partitioned_table,
)
from tickloom.sources.scratch import cached
from tickloom.streaming import feeds


def _start_ticker_stream(
    spark: SparkSession,
    history: str,
    updates: str,
    table: str,
    checkpoint: str,
    settings: Settings,
    transform: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Per batch, apply ``transform`` to updated tickers' latest indicators and upsert the rows."""
    updates_df = feeds.read_feed(spark, updates, PRICE_UPDATES_SCHEMA, settings.stream)
    layout = PartitionLayout(
        "ticker", buckets=settings.storage.buckets, order=("ticker",)
    )
    lookback = settings.features.lookback
    state_path = f"{checkpoint}/recent_bars"
    if not is_partitioned_table(spark, state_path):
        bars_df = deduplicate_closes(read_usable_bars(spark, history, table))
        PartitionedTable.create(
            to_initial_versions(get_latest_bars(bars_df, lookback)), state_path, layout
        )
    state_table = PartitionedTable.open(spark, state_path)

    def get_lookback_bars(versions_df: DataFrame) -> DataFrame:
        return get_latest_bars(
            get_latest_versions(versions_df.select(*state_table.schema.names)), lookback
        )

    def compute_output(versions_df: DataFrame) -> DataFrame:
        return transform(
            compute_latest_indicators(get_lookback_bars(versions_df), settings.features)
        )

    schema = compute_output(state_table.no_rows()).schema
    keyed_layout = replace(layout, key=("ticker",))
    output_table = PartitionedTable.open_or_start(spark, table, schema, keyed_layout)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        should_compact = feeds.should_compact(batch_id, settings.stream)
        with cached(get_lookback_bars(filter_usable_updates(batch_df))) as new_bars_df:
            if should_compact:
                state_table.rewrite(
                    new_bars_df,
                    lambda existing_df: get_lookback_bars(
                        existing_df.unionByName(new_bars_df)
                    ),
                )
            else:
                state_table.append(new_bars_df)
            output_table.upsert(
                compute_output(state_table.look_up(new_bars_df)), should_compact
            )

    return feeds.start(
        updates_df, process_batch, f"{checkpoint}/progress", settings.stream
    )


def follow_trend_signals(
    spark: SparkSession,
    history: str,
    updates: str,
    table: str,
    checkpoint: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Maintain the indicators and trend signal for each updated ticker's latest bar."""
    moving_average_columns = [
        f"ma{window}" for window in dict.fromkeys(settings.features.trend)
    ]
    indicator_columns = [
        "daily_return",
        *moving_average_columns,
        settings.features.volatility_name,
    ]

    def select_signals(indicators_df: DataFrame) -> DataFrame:
        return indicators_df.select(
            "ticker", "date", "close", *indicator_columns, "baseline_prediction"
        )

    return _start_ticker_stream(
        spark, history, updates, table, checkpoint, settings, select_signals
    )


def follow_forecasts(
    spark: SparkSession,
    history: str,
    updates: str,
    saved_model: str,
    table: str,
    checkpoint: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Maintain a saved model's next-day forecast for each updated ticker."""
    model = load_model(spark, saved_model)

    def compute_forecasts(indicators_df: DataFrame) -> DataFrame:
        return with_predictions(model, indicators_df).select(
            "ticker",
            "date",
            "close",
            isnotnull("probability").alias("is_scored"),
            positive_class_value("probability").alias("probability_up"),
            "prediction",
        )

    return _start_ticker_stream(
        spark, history, updates, table, checkpoint, settings, compute_forecasts
    )
