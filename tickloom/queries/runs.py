"""Queries that run experiments and compare archived runs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws

from tickloom.operators import archive, run_reports, summaries
from tickloom.plans import experiment, reporting
from tickloom.queries.inputs import (
    download_paths,
    create_output_paths,
    table,
    table_path,
)
from tickloom.sources.scratch import materialize, scratch_folder


def _archive_path(data_dir: str) -> str:
    return table_path(data_dir, "run_files")


def _read_archive(spark: SparkSession, data_dir: str) -> archive.Archive:
    return reporting.read_archive(spark, _archive_path(data_dir))


def _summary(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    results = summaries.parse_results(_read_archive(spark, data_dir), kind)
    return materialize(summaries.build_typed_summary(results, kind), f"{kind}-summary")


def _write_summary(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return reporting.write_typed_summary(
        spark, _archive_path(data_dir), create_output_paths(spark).root, kind
    )


def run_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run and archive a default-model experiment on ten tickers per download; return its stages."""
    sources = download_paths(data_dir)
    return experiment.run_experiment(spark, *sources, scratch_folder(spark, "archive"))


def run_watchlist_experiment(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2022, 9, 1),
    end: date = date(2024, 12, 2),
) -> DataFrame:
    """Evaluate each ticker in the downloads' ticker files in an experiment on adjusted prices."""
    ticker_text = concat_ws("\n", "arg_ticker_file", "config_ticker_file")
    watchlist_dir = scratch_folder(spark, "tickers")
    archive_dir = scratch_folder(spark, "archive")
    table(spark, data_dir, "downloads").select(ticker_text).write.text(watchlist_dir)
    return experiment.run_watchlist_experiment(
        spark,
        *download_paths(data_dir),
        archive_dir,
        None,
        watchlist_dir,
        start,
        end,
        adjust=True,
    )


def discover_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archive's run directories, classifying each as scripted or manual by its name."""
    runs_df = _read_archive(spark, data_dir).runs
    return runs_df.select("run_id", "is_timestamped", "has_metadata", "file_count")


def resolve_result_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the authoritative copy of each result file in every run directory."""
    files_df = archive.list_result_files(_read_archive(spark, data_dir).runs, "copies")
    resolved_df = files_df.dropna(subset="source_file")
    return resolved_df.select("run_id", "result_kind", "source_file", "copies")


def parse_run_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each run's metadata file into key-value pairs."""
    return archive.run_metadata(_read_archive(spark, data_dir).texts.files)


def run_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each run's universe size, model, timestamp, host and commit from metadata or run ID."""
    return _read_archive(spark, data_dir).runs.select(*archive.LINEAGE_COLUMNS)


def summarize_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four cross-run summaries and return all result file values in long format."""
    return reporting.summarize_archive(
        spark, _archive_path(data_dir), create_output_paths(spark).root
    )


def summary_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the model metrics of all runs into one typed table with run lineage."""
    return _write_summary(spark, data_dir, "model")


def summary_backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the backtest metrics of all runs into one typed table with run lineage."""
    return _write_summary(spark, data_dir, "backtest")


def summary_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the benchmark timings of all runs into one typed table with run lineage."""
    return _write_summary(spark, data_dir, "benchmark")


def summary_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all stage timings into one typed table, filling missing values from run metadata."""
    return _write_summary(spark, data_dir, "stage")


def summary_view(
    spark: SparkSession, data_dir: str, kind: str = "backtest"
) -> DataFrame:
    """Write the four short, formatted report views and return the one for ``kind``."""
    return reporting.write_summary_views(
        spark, _archive_path(data_dir), create_output_paths(spark).root
    )[kind]


def comparable_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select benchmark timings that match their run's universe size, so runs are comparable."""
    return run_reports.select_comparable_benchmarks(
        _summary(spark, data_dir, "benchmark")
    )


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight series of runtime, model quality and backtest metrics by universe size."""
    return run_reports.metric_series(
        reporting.read_results(spark, _archive_path(data_dir))
    )


def audit_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify failed and incomplete runs, their missing results and the stage to restart from."""
    return run_reports.audit_runs(_read_archive(spark, data_dir))


def run_failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the failure reason, if logged, for each failed or incomplete run."""
    return run_reports.extract_failure_reasons(_read_archive(spark, data_dir))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scripted runs by Sharpe ratio for each universe size."""
    scripted_archive = reporting.read_archive(
        spark, _archive_path(data_dir), only_timestamped=True
    )
    return run_reports.build_leaderboard(scripted_archive)


def stage_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commit's stage runtimes to the median for the same model and universe size."""
    return run_reports.stage_slowdowns(_summary(spark, data_dir, "stage"))
