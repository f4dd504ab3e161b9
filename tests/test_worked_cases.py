"""Query tests with hand-computed results on small synthetic inputs, including ties and nulls."""

import math
from statistics import mean, stdev

import pytest

from tests.support import NAN, assert_same_rows, bar, day, write_parquet
from tickloom import schemas
from tickloom.queries.catalog import all_queries

SCHEMAS = {
    "predictions": schemas.PREDICTIONS_SCHEMA,
    "portfolio_returns": schemas.PORTFOLIO_RETURNS_SCHEMA,
    "prices": schemas.BARS_SCHEMA,
    "run_files": schemas.TEXT_FILES_SCHEMA,
    "instance_usage": schemas.INSTANCE_USAGE_SCHEMA,
    "benchmark_timings": schemas.BENCHMARK_TIMINGS_SCHEMA,
}


@pytest.fixture
def check(spark, tmp_path):
    def check_query(
        query: str, expected: list[tuple], where: str = "true", **tables: list
    ) -> None:
        for name, rows in tables.items():
            write_parquet(tmp_path / query / f"{name}.parquet", rows, SCHEMAS[name])
        result = all_queries()[query](spark, str(tmp_path / query))
        assert_same_rows(result.where(where), expected, tolerance=1e-6)

    return check_query


def sharpe(*returns: float) -> float:
    return math.sqrt(252) * mean(returns) / stdev(returns)


def call(ticker, day_offset, prediction, future_return, prob_up, model="m") -> tuple:
    label = float((future_return or 0) > 0)
    probs = prob_up and [1 - prob_up, prob_up]
    return (
        "r",
        model,
        day(day_offset),
        ticker,
        1.0,
        future_return,
        label,
        prediction,
        0.0,
        probs,
    )


# Net of costs, A returns 0.099, -0.05, -0.001 and B returns 0, null, 0.039. Portfolio returns are
# therefore 0.0495, -0.05, 0.019, and buy-and-hold returns are 0, -0.05, 0.03.
PREDICTION_ROWS = [
    *[call("A", 0, 1.0, 0.10, 0.6)] * 2,
    call("A", 1, 1.0, -0.05, 0.6),
    call("A", 2, 0.0, 0.02, 0.4),
    call("B", 0, 0.0, -0.10, 0.5),
    call("B", 1, 1.0, None, None),
    call("B", 2, 1.0, 0.04, 0.6),
]
RUN_KEY = ("r", "m")


def test_active_performance(check):
    expected = (*RUN_KEY, 3, 0.977551, 3.196286, 3.234, 0.511589, 6.321484)
    check("active_performance", [expected], predictions=PREDICTION_ROWS)


def test_ticker_backtests(check):
    metrics_a = (
        3,
        0.04300595,
        sharpe(0.099, -0.05, -0.001),
        -0.05095,
        0.0659,
        2.0,
        2 / 3,
        -0.001,
    )
    metrics_b = 2, 0.039, sharpe(0, 0.039), 0.0, -0.064, 1.0, 0.5, 0.0195
    check(
        "ticker_backtests",
        [(*RUN_KEY, "A", *metrics_a), (*RUN_KEY, "B", *metrics_b)],
        predictions=PREDICTION_ROWS,
    )


def test_round_trip_trades(check):
    trades = [
        ("A", day(0), day(2), 2, 0.045, 0.002),
        ("B", day(2), None, 1, 0.04, 0.001),
    ]
    check(
        "round_trip_trades",
        [(*RUN_KEY, *trade) for trade in trades],
        predictions=PREDICTION_ROWS,
    )


def test_transaction_cost_sweep(check):
    expected = [
        (*RUN_KEY, 0, 3, 0.01745, sharpe(0.05, -0.05, 0.02), -0.05, 3.0),
        (*RUN_KEY, 50, 3, 0.010051875, sharpe(0.0475, -0.05, 0.015), -0.05, 3.0),
    ]
    check(
        "transaction_cost_sweep",
        expected,
        "cost_bps IN (0, 50)",
        predictions=PREDICTION_ROWS,
    )


def test_probability_threshold_sweep(check):
    baseline_metrics = 3, 0.015968475, sharpe(0.0495, -0.05, 0.019), -0.05, 3.0, 0.6
    expected = [
        (*RUN_KEY, 45, 3, -0.032443525, sharpe(-0.001, -0.05, 0.0195), -0.05, 3.0, 0.8),
        (*RUN_KEY, 50, *baseline_metrics),
        (*RUN_KEY, 55, *baseline_metrics),
        (*RUN_KEY, 60, 3, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
    check("probability_threshold_sweep", expected, predictions=PREDICTION_ROWS)


def test_top_k_portfolio(check):
    first_day = [
        ("Z", 0.5, 0.6),
        ("Y", 0.0, 0.6),
        ("X", 0.06, 0.6),
        ("w", 0.03, 0.7),
        ("N", 9.0, None),
    ]
    rows = [call(ticker, 0, 1.0, *rest) for ticker, *rest in first_day] + [
        call("Z", 1, 0.0, 0.1, 0.2)
    ]
    expected = [
        (*RUN_KEY, day(0), ["w", "X", "Y"], 1.0, 0.029, 1.029),
        (*RUN_KEY, day(1), ["Z"], 2.0, 0.098, 1.129842),
    ]
    check("top_k_portfolio", expected, predictions=rows)


def test_unrebalanced_buy_hold(check):
    equities = [(1.0, 1.0), (0.9725, 0.95), (1.00095, 0.9785)]
    expected = [
        (*RUN_KEY, day(offset), *values) for offset, values in enumerate(equities)
    ]
    check("unrebalanced_buy_hold", expected, predictions=PREDICTION_ROWS)


def test_roc_curve(check):
    points = [(0.6, 3, 1, 0.75, 0.5, 0.75), (0.5, 3, 2, 0.75, 1.0, 0.6)]
    points.append((0.4, 4, 2, 1.0, 1.0, 2 / 3))
    check("roc_curve", [("m", *point) for point in points], predictions=PREDICTION_ROWS)


def test_calibration_table(check):
    buckets = [(4, 1, 0.4, 1.0, 0.36), (5, 1, 0.5, 0.0, 0.25), (6, 4, 0.6, 0.75, 0.21)]
    check(
        "calibration_table",
        [(*RUN_KEY, *bucket) for bucket in buckets],
        predictions=PREDICTION_ROWS,
    )


def test_model_agreement(check):
    non_binary_rows = [("r", "n", *row[2:7], 0.7) for row in PREDICTION_ROWS]
    check(
        "model_agreement",
        [("r", "m", "n", 5, 0.4, 2, 1, 1 / 3)],
        predictions=PREDICTION_ROWS + non_binary_rows,
    )


# Starting January 30, equity is 1.1, 0.55, 0.55, 1.1, 0.99. The first two rows are duplicated.
SERIES_KEY = (1, "s")
RETURNS = [
    (*SERIES_KEY, day(29 + n), value)
    for n, value in enumerate([0.1, -0.5, None, 1.0, -0.1])
]
RETURNS += RETURNS[:2]


def test_observed_return_ratios(check):
    observed = (0.1, -0.5, 1.0, -0.1)
    ratios = {
        0: sharpe(*observed),
        4: sharpe(*(value - 0.04 / 252 for value in observed)),
    }
    expected = [
        (*SERIES_KEY, percent, 5, 4, ratio, 0.5) for percent, ratio in ratios.items()
    ]
    check("observed_return_ratios", expected, portfolio_returns=RETURNS)


def test_monthly_returns(check):
    expected = [
        (*SERIES_KEY, day(0), 2, -0.45, -0.45),
        (*SERIES_KEY, day(31), 3, 0.8, -0.01),
    ]
    check("monthly_returns", expected, portfolio_returns=RETURNS)


def test_rolling_risk(check):
    constant_returns = [(*SERIES_KEY, day(offset), 0.01) for offset in range(40, 60)]
    expected = [
        (*SERIES_KEY, day(29), 1, 0.1, 0.0, 0.0),
        (*SERIES_KEY, day(31), 3, -0.45, 0.321455, sharpe(0.1, -0.5, 0)),
        (*SERIES_KEY, day(59), 20, 0.220190, 0.0, 0.0),
    ]
    predicate = "window_periods IN (1, 3) OR date = '2024-02-29'"
    check(
        "rolling_risk",
        expected,
        predicate,
        portfolio_returns=RETURNS + constant_returns,
    )


def test_drawdown_episodes(check):
    episodes = [(day(30), day(30), day(32), 2, -0.5), (day(33), day(33), None, 1, -0.1)]
    check(
        "drawdown_episodes",
        [(*SERIES_KEY, *row) for row in episodes],
        portfolio_returns=RETURNS,
    )


def history(ticker: str, start_offset: int, *closes: float) -> list[tuple]:
    return [
        bar(offset, ticker, close) for offset, close in enumerate(closes, start_offset)
    ]


# The moving averages are equal for five bars. From the jump on, MA(5) stays above MA(20).
VOLATILE_BARS = history("T", -7, 10, 10, 10, 10, 10, 20, 22, 11, 22, 11, None)


def test_trend_window_grid(check):
    expected = [
        (5, 20, "train", 8, 0.099, sharpe(0, 0, 0, 0, 0, 0.099, -0.5, 1), -0.5, 1.0),
        (5, 20, "test", 1, -0.501, 0.0, 0.0, 1.0),
        (10, 20, "train", 8, 0.0, 0.0, 0.0, 0.0),
        (10, 20, "test", 1, 0.0, 0.0, 0.0, 0.0),
    ]
    check("trend_window_grid", expected, "slow = 20", prices=VOLATILE_BARS)


def test_purged_split(check):
    expected = [
        (day(-1), "T", day(0), -0.5, 0.0, "train"),
        (day(0), "T", day(1), 1.0, 1.0, "purged"),
        (day(1), "T", day(2), -0.5, 0.0, "test"),
        (day(2), "T", None, None, None, "unlabelled"),
    ]
    check("purged_split", expected, prices=VOLATILE_BARS)


def test_feature_rank_signal(check):
    final_closes = {"A": (11, 11), "B": (11, 22), "C": (12, 36)}
    prices = [
        row
        for ticker, closes in final_closes.items()
        for row in history(ticker, 0, *[10] * 6, *closes)
    ]
    # The daily returns have ranks 1.5, 1.5, 3 and the future returns have ranks 1, 2, 3.
    expected = [
        (day(6), "daily_return", 3, math.sqrt(3) / 2),
        (day(6), "volume_change", 3, None),
    ]
    predicate = "feature IN ('daily_return', 'volume_change')"
    check("feature_rank_signal", expected, predicate, prices=prices)


def test_trading_gaps(check):
    prices = history("A", 0, 1, 1, 1, None, None, 1) + history(
        "B", 0, 10, *[NAN] * 4, 15
    )
    prices += history("Z", 0, 0, None, 5) + [bar(5, "b", 14)]
    expected = [("B", day(0), day(5), 2, 0.5), ("Z", day(0), day(2), 1, None)]
    check("trading_gaps", expected, prices=prices)


def test_price_quality_report(check):
    prices = [bar(0, "A", 10), bar(0, "a", 9), bar(1, "A", 10, 0), bar(3, "A", NAN)]
    prices += [(day(2), "A", 1, 1, 2, -1, 1, None), bar(0, None, 1)]
    expected = [
        ("A", 5, 1, 1, 3, 1, 1, 2, 1, day(0), day(2)),
        (None, 1, 1, *[0] * 6, None, None),
    ]
    check("price_quality_report", expected, prices=prices)


def test_select_liquid_universe(check):
    prices = history("B", 0, *range(1, 11)) + history("A", 0, *[5.5] * 10)
    prices += history("FEW", 0, *[99] * 9, 0, None) + history("B", 31, *[1] * 10)
    prices += history("A", 60, *[2] * 11) + history("", 0, *[9] * 10)
    expected = [
        (day(31), 1, "A", 10, 550.0, True),
        (day(31), 2, "B", 10, 550.0, True),
        (day(60), 1, "B", 10, 100.0, False),
        (day(91), 1, "A", 11, 200.0, True),
    ]
    check("select_liquid_universe", expected, prices=prices)


FIRST, SECOND, THIRD = (
    f"2025-01-0{day_of_month}_1200_limit_5_baseline" for day_of_month in (1, 2, 3)
)
BACKTEST_CSV_TEMPLATE = "strategy,sharpe_ratio\nmodel_long_cash,9\nmodel_long_cash,{}\n"
RUN_FILES = [
    (
        f"{SECOND}/backtest_metrics.csv",
        BACKTEST_CSV_TEMPLATE.format(1.5) + "equal_weight_buy_hold,2\n",
    ),
    (
        f"{SECOND}/model_metrics.csv",
        "model,accuracy\nbaseline,0.5\nbaseline,0.6\nother,0.7\n",
    ),
    (f"{SECOND}/metadata.txt", "exit_code=0\ngit_commit=old\n"),
    (
        f"{SECOND}/stage_times.csv",
        "stage,runtime_seconds\ntrain,10\ntrain,10\ntrain,\n",
    ),
    (f"{FIRST}/backtest_metrics.csv", BACKTEST_CSV_TEMPLATE.format(1.5)),
    (f"{FIRST}/metadata.txt", "exit_code=2\ngit_commit=new\n"),
    (
        f"{FIRST}/stage_times.csv",
        "stage,runtime_seconds\ntrain,30\ntrain,50\nbacktest,0\n",
    ),
    (f"{THIRD}/backtest_metrics.csv", BACKTEST_CSV_TEMPLATE.format("")),
    ("by hand_limit_5/backtest_metrics.csv", BACKTEST_CSV_TEMPLATE.format(3)),
]


def test_run_leaderboard(check):
    expected = [
        (5, 1, FIRST, "baseline", 1.5, None, None),
        (5, 2, SECOND, "baseline", 1.5, 2.0, 0.6),
    ]
    check("run_leaderboard", expected, run_files=RUN_FILES)


def test_stage_slowdowns(check):
    # The median training runtime is 20 seconds, the midpoint of 10 and 30.
    expected = [("old", "train", 2, 0.5, 0.5), ("new", "train", 2, 2.0, 2.5)]
    check("stage_slowdowns", expected, run_files=RUN_FILES)


def test_run_cost_attribution(check):
    usage_rows = [(1, FIRST, None, 2.0, None)] * 2 + [(2, FIRST, "t3_medium", 10.0, 3)]
    usage_rows += [(3, SECOND, "T3_LARGE", 1.0, 1)]
    usage_rows += [(4, None, None, 4.0, 1), (5, "gone", None, -1.0, 1)]
    expected = [
        ("failed", "baseline", 5, 1, 2, 0, 1.421),
        ("succeeded", "baseline", 5, 1, 1, 1, 0.0),
        ("no_run", None, None, 0, 2, 0, 0.2505),
    ]
    check(
        "run_cost_attribution", expected, run_files=RUN_FILES, instance_usage=usage_rows
    )


TIMINGS = [
    (1, "spark", 10, partitions, seconds)
    for partitions, seconds in [(1, 50), (1, 70), (2, 30), (4, 30), (4, 0), (4, NAN)]
] + [(2, "pandas", 10, 1, None), (2, None, 10, 1, 5)]


def test_runtime_by_engine(check):
    expected = [
        ("spark", 10, 5, 36.0, 0.000835, 0.004175),
        ("pandas", 10, 0, None, None, None),
    ]
    check("runtime_by_engine", expected, benchmark_timings=TIMINGS)


def test_best_partition_count(check):
    partition_stats = [
        (1, 2, 60.0, 1.0, False),
        (2, 1, 30.0, 2.0, True),
        (4, 1, 30.0, 2.0, False),
    ]
    expected = [("spark", 10, *stats) for stats in partition_stats]
    check("best_partition_count", expected, benchmark_timings=TIMINGS)
