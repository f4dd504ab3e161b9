"""Feature profiling: distributions, drift and correlation with future returns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    log1p,
    posexplode,
    rint,
    signum,
    sqrt,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    when,
)

from tickloom.functions.barrier import pushdown_barrier
from tickloom.functions.performance import volatility
from tickloom.operators.ordered import OrderedGroups
from tickloom.operators.sketches import weighted_points
from tickloom.operators.splits import TimeSplit
from tickloom.settings import check_model_inputs
from tickloom.sources.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Treat values equal to eight decimal places as ties, to ignore floating-point noise.
_TICKS_PER_UNIT = 1e8

# Log-scale bins are 0.1 percent wide, with overflow bins for extremes: about 100,000 per feature.
_BINS_PER_E_FOLD = 1000
_MAX_E_FOLDS = 50

# The relative rank error of a quantile is less than 1 / _QUANTILE_POINTS.
_QUANTILE_POINTS = 1000

_RANK_CORRELATION_SCHEMA = (
    "date date, feature string, tickers bigint, rank_correlation double"
)


def _to_ticks(value: str) -> Column:
    return rint(col(value) * _TICKS_PER_UNIT)


def _unpivot_features(
    df: DataFrame, ids: Sequence[Column | str], features: Sequence[str]
) -> DataFrame:
    return df.unpivot(list(ids), list(features), "feature", "value")


def with_scaled_features(split: TimeSplit, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` array scaled by the training standard deviations, without centring.

    Features that are constant in the training set are set to 0.
    """
    check_model_inputs(features)
    stddevs = split.train.agg(*(volatility(col(name)) for name in features)).first()
    scaled_cols = (
        col(name) / stddev if stddev else lit(0.0)
        for name, stddev in zip(features, stddevs)
    )
    return split.with_sides().withColumn("features", array(*scaled_cols))


def feature_drift(split: TimeSplit, features: Sequence[str]) -> DataFrame:
    """Compute train and test summary statistics and the Kolmogorov-Smirnov distance per feature."""
    is_train = col("date") <= split.cut

    def build_stats(name: str) -> Column:
        train = when(is_train, col(name))
        test = when(~is_train, col(name))
        return struct(
            lit(name).alias("feature"),
            count(train).alias("train_rows"),
            count(test).alias("test_rows"),
            avg(train).alias("train_mean"),
            avg(test).alias("test_mean"),
            stddev_samp(train).alias("train_sd"),
            stddev_samp(test).alias("test_sd"),
        )

    summary = split.rows.agg(array(*map(build_stats, features)).alias("features"))
    stats = summary.select(posexplode("features").alias("index", "moments"))
    exploded_value = posexplode(array(*map(_to_ticks, features))).alias(
        "index", "value"
    )
    values = split.rows.select(is_train.alias("is_train"), exploded_value).dropna(
        subset="value"
    )
    return stats.join(_compute_ks_distances(values), "index", "left").select(
        "moments.*", "ks_distance"
    )


def _compute_ks_distances(values: DataFrame) -> DataFrame:
    """Compute the exact train/test KS distance per feature ``index`` without a full sort.

    A histogram gives the CDF difference at each bin edge and an upper bound within each bin. Only
    bins that could exceed the maximum edge difference are expanded into their distinct values.
    Every other bin is treated as a single value.
    """
    value = col("value")
    magnitude = least(log1p(F.abs(value)), lit(_MAX_E_FOLDS)) * _BINS_PER_E_FOLD
    binned = values.withColumn(
        "bin", pushdown_barrier((signum(value) * magnitude).cast("int"))
    )
    split_counts = count_if("is_train").alias("train"), count_if(
        ~col("is_train")
    ).alias("test")
    histogram = binned.groupBy("index", "bin").agg(
        F.max(value).alias("value"), *split_counts
    )
    bins = materialize(_flag_candidate_bins(histogram), "drift-bins")
    candidate_bins = broadcast(bins.where("is_open").select("index", "bin"))
    expanded = (
        binned.join(candidate_bins, ["index", "bin"])
        .groupBy("index", "value")
        .agg(*split_counts)
    )
    collapsed = bins.where(~col("is_open")).select(*expanded.columns)
    points = materialize(expanded.union(collapsed), "drift-points")

    groups = OrderedGroups.measure(points, ["index"], ["value"])
    train_cdf, test_cdf = (
        try_divide(col(f"{split_name}_before") + col(split_name), f"{split_name}_total")
        for split_name in ("train", "test")
    )
    return (
        groups.tally(points, train=F.sum("train"), test=F.sum("test"))
        .groupBy("index")
        .agg(F.max(F.abs(train_cdf - test_cdf)).alias("ks_distance"))
    )


def _flag_candidate_bins(histogram: DataFrame) -> DataFrame:
    window = Window.partitionBy("index")

    def build_cdf_bounds(split_name: str) -> dict[str, Column]:
        cumulative = F.sum(split_name).over(window.orderBy("bin"))
        total = F.sum(split_name).over(window)
        return {
            f"{split_name}_low": try_divide(cumulative - col(split_name), total),
            f"{split_name}_high": try_divide(cumulative, total),
        }

    cdf_bounds = build_cdf_bounds("train") | build_cdf_bounds("test")
    train_low, train_high, test_low, test_high = map(col, cdf_bounds)
    max_edge_distance = F.max(F.abs(train_high - test_high)).over(window)
    bin_upper_bound = greatest(train_high - test_low, test_high - train_low)
    edges = histogram.withColumns(cdf_bounds)
    return edges.select(
        *histogram.columns, (bin_upper_bound > max_edge_distance).alias("is_open")
    )


def compute_rank_correlation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's Spearman correlation with ``future_return`` per date.

    Uses a single shuffle if every date fits in one task; otherwise ranks each date in slices.
    """
    columns = ["future_return", *features]
    complete_rows = df.dropna(subset=columns).select(
        "date", *(_to_ticks(name).alias(name) for name in columns)
    )
    date_groups = OrderedGroups.measure(complete_rows, ["date"], ["future_return"])
    if date_groups.cuts:
        return _rank_correlation_in_slices(complete_rows, date_groups, features)
    return _rank_correlation_by_day(complete_rows, list(features))


def _rank_correlation_by_day(df: DataFrame, features: list[str]) -> DataFrame:
    def compute_centred_ranks(column: pa.ChunkedArray) -> np.ndarray:
        _, inverse, counts = np.unique(
            column.to_numpy(), return_inverse=True, return_counts=True
        )
        return (2.0 * np.cumsum(counts) - counts - len(column))[inverse]

    def correlate(x: np.ndarray, y: np.ndarray) -> float | None:
        denominator = np.sqrt((x @ x) * (y @ y))
        return np.clip(x @ y / denominator, -1, 1) if denominator else None

    def correlate_group(group: pa.Table) -> pa.Table:
        return_ranks = compute_centred_ranks(group["future_return"])
        correlations = [
            correlate(compute_centred_ranks(group[name]), return_ranks)
            for name in features
        ]
        return pa.table(
            {
                "date": pa.repeat(group["date"][0], len(features)),
                "feature": features,
                "tickers": [len(group)] * len(features),
                "rank_correlation": pa.array(correlations, pa.float64()),
            }
        )

    return df.groupBy("date").applyInArrow(correlate_group, _RANK_CORRELATION_SCHEMA)


def _rank_correlation_in_slices(
    df: DataFrame, date_groups: OrderedGroups, features: Sequence[str]
) -> DataFrame:
    # Rows below minus rows above equals twice the centred rank, using the average rank for ties.
    x = 2.0 * col("ties_before") + col("ties") - col("ties_total")
    y = col("y")
    return_ranks = date_groups.tally(df, ties=count("*")).select(
        "date", "future_return", x.alias("y")
    )
    values = _unpivot_features(
        df.join(return_ranks, ["date", "future_return"]), ["date", "y"], features
    )

    keys = ["date", "feature"]
    feature_groups = OrderedGroups.measure(
        _unpivot_features(df, ["date"], features), keys, ["value"]
    )
    denominator = sqrt(F.sum(col("ties") * x * x) * F.sum("y_squared"))
    correlation = greatest(
        lit(-1.0), least(lit(1.0), try_divide(F.sum(x * y), denominator))
    )
    return (
        feature_groups.tally(
            values, F.sum(y).alias("y"), F.sum(y * y).alias("y_squared"), ties=count(y)
        )
        .groupBy(*keys)
        .agg(
            F.sum("ties").alias("tickers"),
            when(denominator > 0, correlation).alias("rank_correlation"),
        )
    )


def compute_monthly_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles per month and feature using mergeable sketches."""
    with_month = df.withColumn("month_start", trunc("date", "month"))
    values = {name: col(name) for name in features}
    keys = ["month_start", "name"]
    points = weighted_points(with_month, ["month_start"], values, _QUANTILE_POINTS)
    ranked = OrderedGroups.measure(points, keys, ["value"]).tally(
        points, weight=F.sum("weight")
    )
    rank_offset = col("weight_total") * col("percentile") / 100 - col("weight_before")
    row_count = (
        (col("weight_total") / _QUANTILE_POINTS).cast("bigint").alias("row_count")
    )
    return (
        ranked.withColumn("percentile", explode(lit(list(percentiles))))
        .where(
            ((rank_offset > 0) | (col("weight_before") == 0))
            & (rank_offset <= col("weight"))
        )
        .select(
            "month_start",
            col("name").alias("feature"),
            "percentile",
            row_count,
            "value",
        )
    )
