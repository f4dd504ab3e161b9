"""Tests for running, archiving and summarising experiments on disk. All files are synthetic."""

import re
from functools import partial
from pathlib import Path

import numpy as np
import pytest

from tests.brute_force import fit_reference_model, query_duckdb
from tests.market import make_mean_reverting_bars
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    day,
    make_dataframe,
    read_report,
    to_tuples,
    write_files,
    write_parquet,
)
from tickloom.operators import run_reports
from tickloom.operators.archive import STAGES
from tickloom.plans import experiment, reporting
from tickloom.plans.outputs import OutputPaths
from tickloom.queries import downloads_sql, inputs_sql, prices_sql, runs
from tickloom.queries.inputs import download_paths
from tickloom.schemas import DOWNLOAD_ROWS_SCHEMA, DOWNLOADS_SCHEMA
from tickloom.settings import Settings, SweepSettings

SINGLE_TRIAL_SETTINGS = Settings(
    sweep=SweepSettings(ticker_counts=(2,), partition_counts=(1,))
)


@pytest.fixture(scope="module")
def vendor_dir(spark, tmp_path_factory) -> str:
    """Write a download of 12 tickers over 30 training and 10 test days, with a duplicate row."""
    data_dir = tmp_path_factory.mktemp("vendor")
    tickers = list("ABCDEFGHIJKL")
    header = [(ticker, field) for ticker in tickers for field in ("Close", "Volume")]
    request = {
        "download_id": 1,
        "config_tickers": tickers,
        "ticker_limit": 1,
        "header": header,
    }
    daily_bars = zip(*(make_mean_reverting_bars(ticker, -29, 10) for ticker in tickers))
    rows = [
        (1, str(bars[0][0]), [str(cell) for bar in bars for cell in bar[-2:]])
        for bars in daily_bars
    ]
    write_parquet(data_dir / "downloads.parquet", [request], DOWNLOADS_SCHEMA)
    write_parquet(
        data_dir / "download_rows.parquet",
        [*rows, rows[0], (1, None, [])],
        DOWNLOAD_ROWS_SCHEMA,
    )
    return str(data_dir)


def _read_file_contents(directory: Path) -> dict:
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_each_stage_reports_output_row_count(spark, vendor_dir):
    stages = runs.run_experiment(spark, vendor_dir).collect()
    assert [row.stage for row in stages] == [*STAGES, "total_pipeline"]
    assert [row.output_rows for row in stages] == [410, 340, 100, 9, 6, None]
    assert stages[-1].runtime_seconds >= max(row.runtime_seconds for row in stages) >= 0
    (run_id,) = {row.run_id for row in stages}
    assert re.fullmatch(r"\d{4}-\d\d-\d\d_\d{6}_limit_10_logistic_regression", run_id)


def test_successful_and_failed_runs_are_archived_and_summarised(
    spark, vendor_dir, tmp_path
):
    archive = tmp_path / "archive"
    sources = download_paths(vendor_dir)
    run = partial(experiment.run_experiment, spark, *sources, str(archive))
    successful_run = run(
        ticker_limit=2,
        model="random_forest",
        git_commit="007",
        settings=SINGLE_TRIAL_SETTINGS,
    )
    output_paths = OutputPaths(str(archive / successful_run.first().run_id))
    original_contents = _read_file_contents(Path(output_paths.root))
    with pytest.raises(ValueError, match="ma7"):
        run(settings=Settings(model_inputs=("ma7",)))
    assert _read_file_contents(Path(output_paths.root)) == original_contents
    assert Settings.load(output_paths.settings) == SINGLE_TRIAL_SETTINGS
    assert Path(output_paths.model("random_forest")).exists()

    archived_runs = reporting.read_archive(spark, str(archive), only_timestamped=True)
    audit = run_reports.audit_runs(archived_runs)
    expected_failure = ("failed", ["model", "backtest", "benchmark"], 3, "train")
    assert_same_rows(
        audit.drop("run_id"), [("succeeded", [], 5, None), expected_failure]
    )
    (failure,) = reporting.write_failure_reasons(
        spark, str(archive), f"{tmp_path}/why"
    ).collect()
    assert (
        re.search("ERROR ValueError: .*ma7", failure.reason)
        and failure.exit_code == "1"
    )
    metadata = (archive / failure.run_id / "metadata.txt").read_text()
    assert re.search("error_type=ValueError\nerror_message=.*ma7", metadata)
    reporting.summarize_archive(spark, str(archive), str(archive))
    summaries = [
        read_report(archive / name) for name in reporting.SUMMARY_FILES.values()
    ]
    assert [len(rows) for rows in summaries] == [1, 2, 1, 6 + 4]
    summary_row = summaries[0][0]
    assert (
        summary_row["git_commit"],
        summary_row["ticker_limit"],
        summary_row["test_rows"],
    ) == ("007", "2", "20")
    series = reporting.write_metric_series(spark, str(archive), str(archive))
    assert series.select("series").distinct().count() == 8


def test_watchlist_run_reports_every_listed_ticker(spark, vendor_dir, tmp_path):
    run = partial(
        experiment.run_watchlist_experiment,
        spark,
        *download_paths(vendor_dir),
        str(tmp_path),
    )
    for empty_watchlist in (None, " , # none"):
        with pytest.raises(ValueError, match="no ticker"):
            run(empty_watchlist)
    report = run(
        "a,Z,A",
        "no such file",
        day(-19),
        day(6),
        adjust=True,
        settings=SINGLE_TRIAL_SETTINGS,
    )
    closes = {row[0]: row[5] for row in make_mean_reverting_bars("A", -29, 10)}
    expected_row = "A", 25, day(-19), day(5), 14, 5, closes[day(5)] / closes[day(1)] - 1
    assert_same_rows(
        report.drop("brier_score"), [expected_row, ("Z", 0, None, None, 0, 0, None)]
    )
    (run_dir,) = tmp_path.iterdir()
    metadata = (run_dir / "metadata.txt").read_text()
    assert "adjusted=True\nstart=2023-12-13\nend=2024-01-07" in metadata
    audit = run_reports.audit_runs(reporting.read_archive(spark, str(tmp_path), True))
    assert_same_rows(audit, [(run_dir.name, "succeeded", [], 5, None)])


def test_sample_watchlist_matches_sql_and_reference_model(spark, sample_dir, tmp_path):
    lines_sql = inputs_sql.split_lines_sql(
        "concat_ws(chr(10), arg_ticker_file, config_ticker_file)"
    )
    watchlist_sql = f"""
        SELECT DISTINCT upper(line) AS ticker FROM (SELECT unnest({lines_sql}) AS line FROM downloads)
        WHERE line <> '' AND line NOT LIKE '#%'
    """
    with connect_duckdb(sample_dir) as connection:
        connection.execute(f"""
            CREATE OR REPLACE VIEW prices AS FROM ({downloads_sql.INGEST_VENDOR_DOWNLOADS})
            WHERE ticker IN ({watchlist_sql}) AND date >= '2022-09-01' AND date < '2024-12-02'
        """)
        connection.sql(prices_sql.ADJUSTED_PRICES).write_parquet(
            f"{tmp_path}/prices.parquet"
        )
    rows = query_duckdb(str(tmp_path))
    train = rows[rows.side == "train"]
    test = rows[rows.side == "test"]
    squared_errors = (fit_reference_model(train).chances(test) - test.label) ** 2
    expected = {
        "bars": query_duckdb(str(tmp_path), "FROM prices").groupby("ticker").size(),
        "train_rows": train.groupby("ticker").size(),
        "test_rows": test.groupby("ticker").size(),
        "brier_score": squared_errors.groupby(test.ticker).mean(),
        "buy_hold_cumulative": (1 + test.future_return)
        .groupby(test.ticker)
        .prod(min_count=1)
        - 1,
    }
    report = (
        runs.run_watchlist_experiment(spark, sample_dir).toPandas().set_index("ticker")
    )
    assert sorted(report.index) == sorted(
        query_duckdb(sample_dir, watchlist_sql).ticker
    )
    for column, values in expected.items():
        aligned_values = values.reindex(
            report.index, fill_value=0 if values.dtype.kind == "i" else np.nan
        )
        np.testing.assert_allclose(report[column], aligned_values, atol=1e-4)


@pytest.mark.parametrize(
    ("limit", "model"), [(0, "baseline"), (-1, "baseline"), (1, "all")]
)
def test_invalid_parameters_are_rejected_before_writing_output(
    spark, tmp_path, limit, model
):
    with pytest.raises(ValueError):
        experiment.run_experiment(
            spark, "downloads", "rows", str(tmp_path), limit, model
        )
    assert not any(tmp_path.iterdir())


@pytest.fixture
def archive(tmp_path) -> str:
    file_contents = {
        "2025-03-01_1200_limit_5_baseline/results/model_metrics.csv": "model,f1,note\nx,0.5,hi\n",
        "2025-03-01_1200_limit_5_baseline/old/model_metrics.csv": "model\nstale\n",
        "by hand 100%/metadata.txt": "limit=7\nhostname=box\n",
        "by hand 100%/model_metrics.csv": "F1,f1,model\n9,0.25,y\n",
        "by hand 100%/stage_times.csv": "stage,hostname\ntrain,\nbacktest,own\n",
        "by hand 100%/backtest_metrics.csv": b"\xff\xfe",
        "by hand 100%/benchmark_results.csv": "engine\na,b\n",
        "summary_plots/model_metrics.csv": "model\nplot\n",
    }
    return write_files(tmp_path / "archive", file_contents)


def test_summaries_merge_schemas_and_are_idempotent(spark, archive):
    for _ in range(2):
        reporting.summarize_archive(spark, archive, archive)
        model_metrics = read_report(f"{archive}/summary_model_metrics.csv")
        actual = {
            (row["ticker_limit"], row["f1"], row["note"], row["F1_"])
            for row in model_metrics
        }
        assert len(model_metrics) == 2 and actual == {
            ("5", "0.5", "hi", ""),
            ("7", "0.25", "", "9"),
        }
    stages = read_report(f"{archive}/summary_stage_times.csv")
    assert {row["stage"]: row["hostname"] for row in stages} == {
        "train": "box",
        "backtest": "own",
    }
    problems = sorted(
        row["problem"] for row in read_report(f"{archive}/summary_problems.csv")
    )
    assert problems == ["missing"] * 3 + ["overlong_row", "unreadable"]


def test_only_timestamped_excludes_manual_runs_and_writes_all_views(
    spark, archive, tmp_path
):
    views = reporting.write_summary_views(
        spark, archive, str(tmp_path), only_timestamped=True
    )
    rows_by_view = {
        kind: to_tuples(view.drop("run_id")) for kind, view in views.items()
    }
    model_row = (1, "5", "x", "nan", "0.5000", "nan", "nan")
    assert rows_by_view == {
        "model": [model_row],
        "backtest": [],
        "benchmark": [],
        "stage": [],
    }


def test_stage_view_has_higher_row_limit(spark, sample_dir):
    assert runs.summary_view(spark, sample_dir, "stage").count() == 60


def test_missing_archive_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="archive"):
        reporting.summarize_archive(spark, str(tmp_path / "none"), str(tmp_path))


def test_benchmarks_fall_back_to_max_ticker_count_only_if_no_run_matches_its_limit(
    spark,
):
    schema = (
        "run_id string, row_index int, ticker_limit bigint, ticker_count double, "
        "engine string, partitions double, runtime_seconds double"
    )
    rows = [("a", 1, 50, 3.0), ("a", 2, 50, 10.0), ("a", 3, 50, 10.0)]
    rows += [("b", 1, 9, None), ("c", 1, None, 1.0)]

    def get_comparable_keys(timings: list) -> set:
        comparable_df = run_reports.select_comparable_benchmarks(
            make_dataframe(spark, timings, schema)
        )
        return {row[:2] for row in to_tuples(comparable_df)}

    assert get_comparable_keys(rows) == {("a", 2), ("a", 3)}
    assert get_comparable_keys([*rows, ("d", 1, 3, 3.0)]) == {("d", 1)}
