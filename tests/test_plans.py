"""Tests for physical plan structure and the location of intermediate results."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import array, col, date_from_unix_date, least, lit, sin

from tests.support import assert_same_rows, make_dataframe
from tickloom.operators import backtest, evaluation, vendor
from tickloom.operators.features import build_feature_table
from tickloom.plans import backtesting, features
from tickloom.queries.catalog import all_queries
from tickloom.queries.inputs import bars, table
from tickloom.schemas import DOWNLOADS_SCHEMA
from tickloom.settings import Settings
from tickloom.sources.partitioned import PartitionLayout
from tickloom.sources.scratch import materialize, scratch_folder

# Expected shuffle count for each query that compiles to a single lazy plan.
EXPECTED_SHUFFLES = {
    "clean_prices": 1,
    "full_window_features": 2,
    "custom_window_features": 2,
    "price_quality_report": 2,
    "approx_ticker_coverage": 2,
    "trend_window_grid": 4,
    "backtest_positions": 2,
    "round_trip_trades": 2,
    "transaction_cost_sweep": 4,
    "probability_threshold_sweep": 4,
    "top_k_portfolio": 3,
    "calibration_table": 1,
    "return_summary": 2,
    "drawdown_episodes": 2,
    "run_catalog": 1,
    "run_leaderboard": 2,
    "fleet_cost": 1,
}


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query) -> str:
        df = all_queries()[query](spark, odd_dir) if isinstance(query, str) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def _parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_lazy_queries_scan_once_and_stay_in_the_jvm(plan_of, name):
    operators = _parse_operators(plan_of(name))
    assert (operators.count("Scan"), operators.count("Exchange")) == (
        1,
        EXPECTED_SHUFFLES[name],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", " ".join(operators)
    )


def test_duplicate_bars_are_partially_aggregated_before_shuffle(plan_of):
    operators = _parse_operators(plan_of("clean_prices"))
    assert "SortAggregate" in operators[: operators.index("Exchange")]


@pytest.mark.parametrize("name", ["top_k_portfolio", "run_leaderboard"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert "WindowGroupLimit Exchange" in " ".join(_parse_operators(plan_of(name)))


def test_feature_table_write_adds_no_shuffle(spark, odd_dir, plan_of):
    features_df = build_feature_table(bars(spark, odd_dir).repartition(5, "ticker"))
    operators = _parse_operators(
        plan_of(
            PartitionLayout("ticker", buckets=5, single_files=True).group(features_df)
        )
    )
    assert (operators.count("Exchange"), operators.count("Window")) == (2, 2)


@pytest.mark.parametrize("megabytes", [500, 3_000, 300_000])
def test_feature_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, megabytes
):
    monkeypatch.setattr(features, "total_bytes", lambda *_: megabytes * 2**20)
    assert megabytes / features._default_partitions(spark, "prices.parquet") <= 8


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("discover_runs", "content"),
        ("resolve_result_files", "content"),
        ("backtest_positions", "probability"),
        ("custom_window_features", "high"),
        ("approx_ticker_coverage", "volume"),
    ],
)
def test_scans_prune_unused_columns(plan_of, name, unread):
    (schema,) = re.findall("ReadSchema: .*", plan_of(name))
    assert unread not in schema


def test_prediction_null_filters_are_pushed_down(plan_of):
    (filters,) = re.findall("PushedFilters: .*", plan_of("backtest_positions"))
    assert all(
        f"IsNotNull({name})" in filters for name in ("date", "ticker", "future_return")
    )


def test_prediction_cleaning_and_positions_share_one_shuffle_and_sort(
    spark, odd_dir, plan_of
):
    predictions_df = table(spark, odd_dir, "predictions")
    daily_df = backtesting._build_daily_portfolios(predictions_df, Settings())
    operators = _parse_operators(plan_of(daily_df))
    before_window = operators[: operators.index("Window")]
    assert (before_window.count("Exchange"), before_window.count("Sort")) == (1, 1)
    expected_df = backtest.build_daily_portfolio(
        backtest.positions(backtest.clean_predictions(predictions_df))
    )
    assert assert_same_rows(daily_df, expected_df) > 0


def test_skewed_ticker_predictions_are_partially_aggregated_before_shuffle(
    spark, odd_dir, plan_of, tiny_slices
):
    predictions_df = table(spark, odd_dir, "predictions")
    tradable_df = backtest.clean_predictions(predictions_df, by_ticker=True)
    operators = _parse_operators(plan_of(tradable_df))
    assert "SortAggregate" in operators[: operators.index("Exchange")]
    assert assert_same_rows(tradable_df, backtest.clean_predictions(predictions_df)) > 0


def test_sliced_auc_is_exact_and_scans_input_once(spark, plan_of, tiny_slices):
    predictions_df = spark.range(200).select(
        lit("forest").alias("model"),
        (col("id") % 3 == 0).cast("double").alias("label"),
        lit(1.0).alias("prediction"),
        array(lit(0.0), col("id") * col("id") % 41).alias("raw_prediction"),
    )
    metrics_df = evaluation.evaluate_predictions(predictions_df, ["model"])
    assert _parse_operators(plan_of(metrics_df)).count("Range") == 1
    positive_scores = [i**2 % 41 for i in range(200) if i % 3 == 0]
    negative_scores = [i**2 % 41 for i in range(200) if i % 3]
    concordance = [
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    ]
    assert metrics_df.first().area_under_roc == sum(concordance) / len(concordance)


@pytest.fixture
def nothing_is_small(spark):
    """Disable auto-broadcast and lower AQE size thresholds so small tables act like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


def test_large_download_uses_skew_join(spark, plan_of, nothing_is_small):
    request = {"download_id": 1, "arg_tickers": ["A"], "header": [("Close", None)]}
    plans_df = vendor.plan_downloads(make_dataframe(spark, [request], DOWNLOADS_SCHEMA))
    raw_df = spark.range(50_000, numPartitions=8).select(
        least("id", lit(1)).alias("download_id"),
        lit("2024-01-02").alias("bar_time"),
        array(col("id").cast("string")).alias("cells"),
    )
    audit_df = vendor.audit_downloads(
        plans_df, vendor.unpivot_to_bars(plans_df, raw_df)
    )
    assert [row.bar_rows for row in audit_df.collect()] == [49_999]
    assert "skew=true" in plan_of(audit_df)


def test_date_with_many_tickers_uses_skew_join(spark, plan_of, nothing_is_small):
    tradable_df = spark.range(50_000).select(
        col("id").cast("string").alias("ticker"),
        date_from_unix_date(least("id", lit(1))).alias("date"),
        sin("id").alias("future_return"),
        lit(1.0).alias("prediction"),
    )
    backtests_df = backtest.ticker_backtests(
        backtest.positions(tradable_df, keys=[]), keys=[]
    )
    assert len(backtests_df.collect()) == 50_000
    assert "skew=true" in plan_of(backtests_df)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")
