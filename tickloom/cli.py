"""Command-line interface: one subcommand per job, with options generated from its parameters."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.plans import (
    backtesting,
    experiment,
    features,
    ingest,
    reporting,
    scoring,
    training,
    updates,
)
from tickloom.queries.catalog import run_query
from tickloom.settings import Settings
from tickloom.streaming import bars, monitoring, signals

COMMANDS: dict[str, Callable] = {
    "ingest": ingest.ingest_downloads,
    "load-files": ingest.load_price_files,
    "clean": ingest.restate_prices,
    "liquid-universe": ingest.select_liquid_universe,
    "store-history": updates.store_history,
    "merge-updates": updates.merge_updates,
    "revisions": updates.write_revision_history,
    "features": features.build_features,
    "refresh-features": features.refresh_features,
    "features-as-of": features.build_features_as_of,
    "sweep": features.scaling_sweep,
    "train": training.train_models,
    "compare-lstm": training.compare_with_sequence_model,
    "tune": training.tune_model,
    "walk-forward": training.walk_forward,
    "score": scoring.score_features,
    "score-new-bars": scoring.score_new_bars,
    "replay": scoring.replay_forecasts,
    "evaluate": scoring.evaluate_predictions,
    "backtest": backtesting.run_backtest,
    "forecast": backtesting.forecast_and_backtest,
    "experiment": experiment.run_experiment,
    "watchlist": experiment.run_watchlist_experiment,
    "failures": reporting.write_failure_reasons,
    "summarize": reporting.summarize_archive,
    "summary-views": reporting.write_summary_views,
    "metric-series": reporting.write_metric_series,
    "rental-costs": reporting.write_rental_costs,
    "follow-bars": bars.follow_latest_bars,
    "follow-files": bars.follow_price_files,
    "follow-signals": signals.follow_trend_signals,
    "follow-forecasts": signals.follow_forecasts,
    "follow-activity": monitoring.follow_feed_activity,
    "follow-quality": monitoring.follow_prediction_quality,
    "follow-risk": monitoring.follow_portfolio_risk,
    "query": run_query,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
    parse = param_type.fromisoformat if param_type in (date, datetime) else param_type
    if param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, type=parse, required=True)
    else:
        default = parameter.default
        parser.add_argument(
            flag, type=parse, default=default, help=f"default: {default}"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, deriving help text and options from each job's docstring and signature."""
    parser = argparse.ArgumentParser(prog="tickloom", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name == "settings":
                subparser.add_argument(
                    "--settings", metavar="FILE", help="a TOML or JSON file"
                )
                subparser.add_argument(
                    "--set",
                    action="append",
                    default=[],
                    metavar="NAME=VALUE",
                    help="change one setting, as in backtest.transaction_cost=0.002",
                )
            elif parameter.name != "spark":
                _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. The master and all other Spark settings come from ``spark-submit``."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if "settings" in options:
        options["settings"] = Settings.load(options["settings"], options.pop("set"))
    spark = SparkSession.builder.appName(f"tickloom {command}").getOrCreate()
    result = COMMANDS[command](spark, **options)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
