"""Nightly point-in-time replay of the price feed, for forecasting without look-ahead bias."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    struct,
    timestamp_micros,
    unix_date,
    unix_micros,
)

from tickloom.functions.clock import utc_date
from tickloom.operators.features import compute_latest_indicators
from tickloom.operators.ordered import greatest_per_key
from tickloom.operators.updates import (
    VERSION_ORDER,
    to_initial_versions,
    get_latest_bars,
)
from tickloom.schemas import BAR_KEY
from tickloom.settings import FeatureSettings


def replay_nightly_indicators(
    closes: DataFrame,
    usable_updates: DataFrame,
    history_end: date,
    settings: FeatureSettings = FeatureSettings(),
) -> DataFrame:
    """Compute indicators for each bar after ``history_end``, as of that bar's nightly cutoff.

    ``closes`` provides the stored history. The cutoff is 00:00 UTC of the next day. Bars first
    fetched after their cutoff produce no row, and later corrections do not change earlier rows.
    All nights are computed in one query plan: each bar version is joined only to the
    ``settings.lookback`` nights whose lookback window can contain it.
    """
    history = to_initial_versions(get_latest_bars(closes, settings.lookback))
    fetch_date = utc_date(timestamp_micros(unix_micros("fetched_at") - 1))
    all_versions = history.union(usable_updates.select(*history.columns))
    all_versions = all_versions.withColumn("known_from", greatest("date", fetch_date))
    # Deduplicate intraday updates to one version per bar and night.
    versions = greatest_per_key(
        all_versions, (*BAR_KEY, "known_from"), (*VERSION_ORDER, "close", "volume")
    )

    is_replay_night = (col("date") > history_end) & (col("known_from") == col("date"))
    preceding_window = Window.partitionBy("ticker").orderBy(unix_date("date"))
    preceding_window = preceding_window.rangeBetween(Window.unboundedPreceding, -1)
    version_window = Window.partitionBy(*BAR_KEY).orderBy("known_from")
    versions = versions.withColumn(
        "first_night", count_if(is_replay_night).over(preceding_window)
    )
    versions = versions.withColumn(
        "replaced_on", lead("known_from").over(version_window)
    )

    replay_nights = versions.where(is_replay_night).select(
        "ticker", col("first_night").alias("number"), col("date").alias("night")
    )
    night_indices = sequence(
        "first_night", col("first_night") + (settings.lookback - 1)
    )
    is_current = coalesce(col("night") < col("replaced_on"), lit(True))
    snapshots = (
        versions.withColumn("number", explode(night_indices))
        .join(replay_nights, ["ticker", "number"])
        .where((col("known_from") <= col("night")) & is_current)
        .select("date", struct("ticker", "night").alias("ticker"), "close", "volume")
    )
    return compute_latest_indicators(snapshots, settings).withColumn(
        "ticker", col("ticker.ticker")
    )
