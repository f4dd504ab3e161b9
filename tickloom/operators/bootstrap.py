"""Bootstrap confidence intervals for the Sharpe ratios of return series.

A series has one row per date, so the array that a task resamples is bounded by the number of dates.
"""

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    get,
    pandas_udf,
    sort_array,
)

from tickloom.functions import performance
from tickloom.numpy_tasks import register_pickle_by_value
from tickloom.operators.risk import fill_missing_returns
from tickloom.schemas import SERIES_KEY
from tickloom.settings import BacktestSettings

# Shorter series get no interval: the sample is too small to represent the return distribution.
MIN_PERIODS = 30

# Resamples are drawn in blocks of this many returns so that each block fits in the CPU cache.
_DRAWS_PER_BLOCK = 2**15


def _resample_sharpe_ratios(
    returns: np.ndarray, resamples: int, seed: Sequence[int]
) -> np.ndarray:
    """Return mean / sample standard deviation per resample, or 0 if its returns are constant."""
    rng = np.random.default_rng(seed)
    ratios = np.zeros(resamples)
    block_size = max(1, _DRAWS_PER_BLOCK // len(returns))
    for start in range(0, resamples, block_size):
        block = ratios[start : start + block_size]
        samples = rng.choice(returns, (len(block), len(returns)))
        has_variance = np.ptp(samples, axis=1) > 0
        np.divide(
            samples.mean(axis=1),
            samples.std(axis=1, ddof=1),
            out=block,
            where=has_variance,
        )
    return ratios


def bootstrap_sharpe(
    returns: DataFrame,
    resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
    keys: Sequence[str] = SERIES_KEY,
    periods_per_year: int = BacktestSettings.periods_per_year,
) -> DataFrame:
    """Compute each series' Sharpe ratio with a percentile bootstrap confidence interval.

    Sampling is seeded only by ``seed`` and the series keys, so retries and reruns are deterministic.
    """
    quantiles = [(1 - confidence) / 2, (1 + confidence) / 2]

    def compute_interval(series_id: str, history: np.ndarray) -> np.ndarray | None:
        if len(history) < MIN_PERIODS:
            return None
        ratios = _resample_sharpe_ratios(
            history, resamples, [seed, zlib.crc32(series_id.encode())]
        )
        return math.sqrt(periods_per_year) * np.quantile(ratios, quantiles)

    @pandas_udf("array<double>")
    def interval_udf(series_ids: pd.Series, histories: pd.Series) -> pd.Series:
        return pd.Series(map(compute_interval, series_ids, histories), dtype=object)

    daily_return = col("daily_return")
    by_series = fill_missing_returns(returns, keys).repartition(*keys).groupBy(*keys)
    series = by_series.agg(
        count("*").alias("periods"),
        performance.sharpe_ratio(daily_return, periods_per_year).alias("sharpe_ratio"),
        sort_array(collect_list(daily_return)).alias("history"),
    )
    with_bounds = series.withColumn(
        "bounds", interval_udf(concat_ws("/", *keys), "history")
    )
    bounds = {"lower_bound": get("bounds", 0), "upper_bound": get("bounds", 1)}
    return with_bounds.withColumns(bounds).drop("history", "bounds")


register_pickle_by_value(__name__)
