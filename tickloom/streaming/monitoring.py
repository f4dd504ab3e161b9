"""Streaming jobs that monitor price feed activity, model accuracy and portfolio risk.

The activity and risk jobs record their input in a log table next to their checkpoint. Replayed
batches add duplicates to the log, but these do not affect the results.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.evaluation import compute_monthly_metrics
from tickloom.operators.quality import (
    select_monitoring_fields,
    aggregate_hourly_activity,
)
from tickloom.operators.risk import CURRENT_RISK_SCHEMA, update_current_risk
from tickloom.schemas import (
    PORTFOLIO_RETURNS_SCHEMA,
    PREDICTIONS_SCHEMA,
    PRICE_UPDATES_SCHEMA,
    RUN_KEY,
    SERIES_KEY,
)
from tickloom.settings import Settings
from tickloom.sources.partitioned import PartitionLayout, PartitionedTable
from tickloom.sources.scratch import cached
from tickloom.streaming import feeds


def follow_feed_activity(
    spark: SparkSession,
    updates: str,
    table: str,
    checkpoint: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Maintain hourly counts of the price feed's messages, rejected updates, late bars and tickers.

    Each batch recomputes only the affected hours, so a redelivered message is counted once no
    matter how late it arrives.
    """
    messages_df = select_monitoring_fields(
        feeds.read_feed(spark, updates, PRICE_UPDATES_SCHEMA, settings.stream)
    )
    layout = PartitionLayout("window_start", period=settings.storage.period)
    log_table = PartitionedTable.open_or_start(
        spark, f"{checkpoint}/ledger", messages_df.schema, layout
    )
    empty_counts_df = aggregate_hourly_activity(log_table.no_rows())
    output_table = PartitionedTable.open_or_start(
        spark, table, empty_counts_df.schema, layout
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feeds.record(log_table, batch_df, batch_id, settings.stream)
        # Distinct hours are few enough to broadcast; shuffling by hour would skew on a burst.
        hours_df = broadcast(batch_df.select("window_start").distinct())
        output_table.replace_keys(
            hours_df, aggregate_hourly_activity(log_table.look_up(hours_df))
        )

    return feeds.start(
        messages_df, process_batch, f"{checkpoint}/progress", settings.stream
    )


def follow_portfolio_risk(
    spark: SparkSession,
    returns: str,
    table: str,
    checkpoint: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Maintain each series' equity and drawdown, applying late-arriving returns in date order.

    Each series is updated incrementally from its output row. It is recomputed from the log only if
    it receives a return dated on or before its last processed date. Both tables are sorted by
    series and appended to, so the cost of a batch depends only on the series it contains.
    """
    stream_df = feeds.read_feed(
        spark, returns, PORTFOLIO_RETURNS_SCHEMA, settings.stream
    )
    keys = list(SERIES_KEY)
    layout = PartitionLayout("series_id", buckets=settings.storage.buckets, order=keys)
    log_table = PartitionedTable.open_or_start(
        spark, f"{checkpoint}/ledger", stream_df.schema, layout
    )
    keyed_layout = replace(layout, key=keys)
    output_table = PartitionedTable.open_or_start(
        spark, table, CURRENT_RISK_SCHEMA, keyed_layout
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feeds.record(log_table, batch_df.distinct(), batch_id, settings.stream)
        first_dates_df = batch_df.groupBy(*keys).agg(F.min("date").alias("first_date"))
        with cached(
            output_table.look_up(batch_df).join(first_dates_df, keys)
        ) as existing_risk_df:
            is_late = col("first_date") <= col("last_date")
            late_series_df = existing_risk_df.where(is_late)
            returns_df = batch_df.unionByName(
                log_table.look_up(late_series_df).join(
                    late_series_df, keys, "left_semi"
                )
            )
            updated_risk_df = update_current_risk(
                existing_risk_df.where(~is_late).drop("first_date"), returns_df
            )
            output_table.upsert(
                updated_risk_df, feeds.should_compact(batch_id, settings.stream)
            )

    return feeds.start(
        stream_df, process_batch, f"{checkpoint}/progress", settings.stream
    )


def follow_prediction_quality(
    spark: SparkSession,
    predictions: str,
    table: str,
    checkpoint: str,
    settings: Settings = Settings(),
) -> StreamingQuery:
    """Maintain each model's monthly confusion matrix counts, accuracy and F1.

    Duplicate predictions are counted, so the counts are kept in Spark's state store, which applies
    each batch exactly once. Only the changed totals are written to the table.
    """
    metrics_df = compute_monthly_metrics(
        feeds.read_feed(spark, predictions, PREDICTIONS_SCHEMA, settings.stream)
    )
    layout = PartitionLayout("month_start", period="month", order=RUN_KEY)
    output_table = PartitionedTable.open_or_start(
        spark, table, metrics_df.schema, layout
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        # Cache the batch to avoid reloading the state store on each use.
        with cached(batch_df) as changed_df:
            output_table.replace_keys(
                changed_df.select(*RUN_KEY, "month_start"), changed_df
            )

    return feeds.start(metrics_df, process_batch, checkpoint, settings.stream)
