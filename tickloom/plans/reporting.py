"""Jobs that summarize archived experiment runs and report their costs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.concurrency import run_concurrently
from tickloom.operators import run_reports, summaries
from tickloom.operators.archive import METADATA_FILE, RESULT_FILES, Archive, index_runs
from tickloom.operators.costs import fleet_cost
from tickloom.plans.outputs import report_findings
from tickloom.settings import Settings
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import read_parquet, overwrite_csv
from tickloom.sources.text_files import read_text_files

SUMMARY_FILES = {
    "model": "summary_model_metrics.csv",
    "backtest": "summary_backtest_metrics.csv",
    "benchmark": "summary_benchmark.csv",
    "stage": "summary_stage_times.csv",
}
PROBLEMS_FILE = "summary_problems.csv"
SERIES_FILE = "metric_series.csv"


def read_archive(
    spark: SparkSession, archive: str, only_timestamped: bool = False
) -> Archive:
    """Read an archive (directory or packed table) and index its runs. Raises if it is missing."""
    text_files = read_text_files(spark, archive, [METADATA_FILE], "archive")
    return Archive(text_files, index_runs(text_files.files, only_timestamped))


def read_results(
    spark: SparkSession, archive: str, only_timestamped: bool = False
) -> DataFrame:
    """Parse every run's result files once and materialize them for reports on multiple kinds."""
    results = summaries.parse_results(read_archive(spark, archive, only_timestamped))
    return materialize(results, "run-results", partition_by="result_kind")


def summarize_archive(
    spark: SparkSession, archive: str, output: str, only_timestamped: bool = False
) -> DataFrame:
    """Overwrite the four cross-run summaries in ``output``, keeping all source columns.

    Missing and unusable files are reported and skipped. Returns the exploded result cells.
    """
    results = read_results(spark, archive, only_timestamped)

    def write_summary(kind: str) -> None:
        overwrite_csv(
            summaries.build_text_summary(results, kind),
            f"{output}/{SUMMARY_FILES[kind]}",
        )

    def write_problems() -> None:
        problems = summaries.find_result_problems(results)
        report_findings(
            problems, "Missing and unusable result files", f"{output}/{PROBLEMS_FILE}"
        )

    run_concurrently(
        spark, write_problems, *(partial(write_summary, kind) for kind in RESULT_FILES)
    )
    return summaries.explode_result_cells(results)


def write_typed_summary(
    spark: SparkSession,
    archive: str,
    output: str,
    kind: str,
    only_timestamped: bool = False,
) -> DataFrame:
    """Overwrite the summary for ``kind`` in ``output``, cast to that kind's expected schema."""
    results = summaries.parse_results(
        read_archive(spark, archive, only_timestamped), kind
    )
    return overwrite_csv(
        summaries.build_typed_summary(results, kind), f"{output}/{SUMMARY_FILES[kind]}"
    )


def write_summary_views(
    spark: SparkSession, archive: str, output: str, only_timestamped: bool = False
) -> dict[str, DataFrame]:
    """Overwrite each summary's compact, formatted view in ``output`` and return them by kind."""
    results = read_results(spark, archive, only_timestamped)

    def write_view(kind: str) -> DataFrame:
        return overwrite_csv(
            summaries.format_summary_view(results, kind), f"{output}/view_{kind}.csv"
        )

    views = run_concurrently(
        spark, *(partial(write_view, kind) for kind in RESULT_FILES)
    )
    return dict(zip(RESULT_FILES, views))


def write_metric_series(
    spark: SparkSession, archive: str, output: str, only_timestamped: bool = False
) -> DataFrame:
    """Overwrite the metric series in ``output``, used to chart results by universe size."""
    series = run_reports.metric_series(read_results(spark, archive, only_timestamped))
    sorted_series = series.orderBy("series", "group_value", "ticker_limit")
    return overwrite_csv(sorted_series, f"{output}/{SERIES_FILE}")


def write_failure_reasons(spark: SparkSession, archive: str, report: str) -> DataFrame:
    """Overwrite the CSV report of failure reasons for failed and incomplete runs."""
    return overwrite_csv(
        run_reports.extract_failure_reasons(read_archive(spark, archive)), report
    )


def write_rental_costs(
    spark: SparkSession, usage: str, report: str, settings: Settings = Settings()
) -> DataFrame:
    """Overwrite the CSV report of instance usage costs, based on ``settings.hourly_rates``."""
    usage_df = read_parquet(spark, usage, "instance usage")
    return overwrite_csv(fleet_cost(usage_df, settings.hourly_rates), report)
