"""Jobs that run and archive an end-to-end experiment, from vendor ingestion to benchmarking."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.evaluation import ticker_outcomes
from tickloom.plans.backtesting import run_backtest
from tickloom.plans.features import build_features, scaling_sweep
from tickloom.plans.ingest import ingest_downloads, read_watchlist
from tickloom.plans.outputs import OutputPaths
from tickloom.plans.run_record import RunRecord
from tickloom.plans.training import read_split, train_models
from tickloom.settings import LOGISTIC_REGRESSION, Settings, check_model_name
from tickloom.sources.filesystem import write_text
from tickloom.sources.predictions import read_predictions
from tickloom.sources.scratch import scratch_folder
from tickloom.sources.tables import overwrite_csv, create_literal_df

_STAGE_REPORT_SCHEMA = (
    "run_id string, ticker_limit int, model string, stage_order int, stage string, "
    "output_rows bigint, runtime_seconds bigint"
)


def _run_stages(
    record: RunRecord,
    ingest: Callable[[str, str], DataFrame],
    scratch_paths: OutputPaths,
    adjust: bool,
    settings: Settings,
) -> dict[str, int]:
    """Run and time the stages sequentially, and return each stage's output row count."""
    spark = record.spark
    model = record.metadata["model"]
    run_paths = OutputPaths(record.folder)

    def download() -> int:
        return ingest(scratch_paths.raw_parquet, scratch_paths.raw_csv).count()

    def feature_engineering() -> int:
        paths = scratch_paths.raw_parquet, scratch_paths.features
        return build_features(spark, *paths, settings=settings, adjust=adjust).count()

    def train() -> int:
        train_models(spark, scratch_paths.features, run_paths.root, model, settings)
        return read_predictions(spark, run_paths.predictions(model)).count()

    def backtest() -> int:
        return (
            run_backtest(
                spark, run_paths.predictions(model), run_paths.results, settings
            )
            .first()
            .periods
        )

    def benchmark() -> int:
        benchmark_dir = f"{scratch_paths.root}/benchmark"
        return scaling_sweep(
            spark, scratch_paths.raw_parquet, benchmark_dir, run_paths.timings, settings
        ).count()

    write_text(spark, run_paths.settings, settings.to_json())
    output_rows = {}
    for stage in (download, feature_engineering, train, backtest, benchmark):
        with record.stage(stage.__name__):
            output_rows[stage.__name__] = stage()
    return output_rows


def run_experiment(
    spark: SparkSession,
    downloads: str,
    download_rows: str,
    archive: str,
    ticker_limit: int = 10,
    model: str = LOGISTIC_REGRESSION,
    git_commit: str = "unavailable",
    settings: Settings = Settings(),
    adjust: bool = False,
) -> DataFrame:
    """Ingest, build features, train, backtest and benchmark, and archive the run.

    Results, predictions, model and settings are written to a new run directory; raw bars and
    features go to a new scratch directory. If a stage fails, the run stops and is archived as
    failed. ``adjust`` adjusts the prices for splits and dividends. Returns each stage's runtime
    and output row count.
    """
    if ticker_limit <= 0:
        raise ValueError(f"The ticker limit must be positive, not {ticker_limit}")
    check_model_name(model)
    scratch_paths = OutputPaths(scratch_folder(spark, "experiment"))
    record = RunRecord.start(
        spark, archive, ticker_limit, model, git_commit=git_commit, adjusted=adjust
    )
    ingest = partial(
        ingest_downloads, spark, downloads, download_rows, ticker_limit=ticker_limit
    )
    with record.whole_run():
        output_rows = _run_stages(record, ingest, scratch_paths, adjust, settings)

    stage_seconds = {
        timing["stage"]: timing["runtime_seconds"] for timing in record.stages
    }
    report_rows = [
        (
            record.run_id,
            ticker_limit,
            model,
            order,
            name,
            output_rows.get(name),
            stage_seconds[name],
        )
        for order, name in enumerate(stage_seconds, start=1)
    ]
    return create_literal_df(spark, report_rows, _STAGE_REPORT_SCHEMA)


def run_watchlist_experiment(
    spark: SparkSession,
    downloads: str,
    download_rows: str,
    archive: str,
    watchlist: str | None = None,
    watchlist_file: str | None = None,
    start: date | None = None,
    end: date | None = None,
    adjust: bool = False,
    model: str = LOGISTIC_REGRESSION,
    git_commit: str = "unavailable",
    settings: Settings = Settings(),
) -> DataFrame:
    """Run and archive an experiment on a watchlist and date range, returning a per-ticker report.

    ``watchlist`` (e.g. ``ABC,DEF``) takes precedence over ``watchlist_file`` (one symbol per line).
    ``start`` is inclusive and ``end`` is exclusive. The run's ticker limit is the watchlist size.
    The report is also archived, and includes tickers without bars.
    """
    check_model_name(model)
    tickers = read_watchlist(spark, watchlist or "", watchlist_file)
    scratch_paths = OutputPaths(scratch_folder(spark, "experiment"))
    date_range = {"start": start, "end": end}
    record = RunRecord.start(
        spark,
        archive,
        tickers.count(),
        model,
        git_commit=git_commit,
        adjusted=adjust,
        **date_range,
    )
    run_paths = OutputPaths(record.folder)
    ingest_args = spark, downloads, download_rows
    ingest = partial(
        ingest_downloads, *ingest_args, watchlist_file=run_paths.watchlist, **date_range
    )
    with record.whole_run():
        tickers.write.text(run_paths.watchlist)
        _run_stages(record, ingest, scratch_paths, adjust, settings)
        outcomes = ticker_outcomes(
            tickers,
            spark.read.parquet(scratch_paths.raw_parquet),
            read_split(spark, scratch_paths.features, settings).train,
            read_predictions(spark, run_paths.predictions(model)),
        )
        return overwrite_csv(outcomes, f"{run_paths.results}/ticker_outcomes.csv")
