"""Comparisons across archived runs: trends, rankings, failures and slowdowns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    avg,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    get,
    isnotnull,
    lit,
    max_by,
    posexplode_outer,
    row_number,
    size,
    split,
    struct,
    substring_index,
    try_divide,
    try_element_at,
    when,
)

from tickloom.operators.archive import (
    LOG_FILE,
    RESULT_FILES,
    STAGES,
    TOTAL_STAGE,
    Archive,
    get_metadata_value,
)
from tickloom.operators.backtest import BUY_HOLD_STRATEGY, MODEL_STRATEGY
from tickloom.operators.ordered import exact_medians
from tickloom.operators.summaries import (
    parse_results,
    explode_result_rows,
    get_result_value,
    build_typed_summary,
)
from tickloom.sources.scratch import materialize

_ERROR_LINE_PATTERN = "ERROR|Error:|Exception:"
_TIMING_COLUMNS = ("engine", "ticker_count", "partitions", "runtime_seconds")


def select_comparable_benchmarks(benchmarks: DataFrame) -> DataFrame:
    """Select the timings whose ticker count matches their run's ticker limit.

    If no run has a match, fall back to each run's largest benchmarked size. This check triggers a
    Spark job, which stops at the first match.
    """
    timings = benchmarks.select("run_id", "row_index", "ticker_limit", *_TIMING_COLUMNS)
    candidates = timings.where(isnotnull("ticker_limit"))
    matching = candidates.where(col("ticker_count") == col("ticker_limit"))
    if not matching.isEmpty():
        return matching
    max_counts = candidates.groupBy("run_id").agg(
        F.max("ticker_count").alias("ticker_count")
    )
    return candidates.join(max_counts, ["run_id", "ticker_count"], "left_semi").select(
        *candidates.columns
    )


def _build_series_points(df: DataFrame, group_col: str, *metrics: str) -> DataFrame:
    points = df.withColumnRenamed(group_col, "group_value")
    return points.unpivot(
        ["group_value", "ticker_limit"], list(metrics), "series", "value"
    )


def _build_runtime_points(stages: DataFrame) -> DataFrame:
    """Key total runtimes by model and all other runtimes, including null stages, by stage."""
    is_total = col("stage") == TOTAL_STAGE
    return stages.select(
        when(is_total, col("model")).otherwise(col("stage")).alias("group_value"),
        "ticker_limit",
        when(is_total, "total_runtime").otherwise("stage_runtime").alias("series"),
        col("runtime_seconds").alias("value"),
    )


def metric_series(results: DataFrame) -> DataFrame:
    """Average runtime, model and backtest metrics by universe size, producing eight series."""

    def build_points(kind: str, group_col: str, *metrics: str) -> DataFrame:
        return _build_series_points(
            build_typed_summary(results, kind, [group_col, *metrics]),
            group_col,
            *metrics,
        )

    benchmarks = select_comparable_benchmarks(
        build_typed_summary(results, "benchmark", _TIMING_COLUMNS)
    )
    engine_runtimes = benchmarks.withColumnRenamed("runtime_seconds", "engine_runtime")
    stages = build_typed_summary(
        results, "stage", ["ticker_limit", "model", "stage", "runtime_seconds"]
    )
    backtest_metrics = ("cumulative_return", "sharpe_ratio", "max_drawdown")
    return (
        _build_series_points(engine_runtimes, "engine", "engine_runtime")
        .unionByName(_build_runtime_points(stages))
        .unionByName(build_points("model", "model", "accuracy", "f1"))
        .unionByName(build_points("backtest", "strategy", *backtest_metrics))
        .where(isnotnull("ticker_limit"))
        .groupBy("series", "group_value", "ticker_limit")
        .agg(count("value").alias("samples"), avg("value").alias("mean_value"))
    )


def run_outcome() -> Column:
    """Map an indexed run's exit code to ``succeeded``, ``failed`` or ``unrecorded``."""
    succeeded = get_metadata_value("exit_code") == "0"
    return (
        when(succeeded, "succeeded").when(~succeeded, "failed").otherwise("unrecorded")
    )


def audit_runs(archive: Archive) -> DataFrame:
    """Report each run's outcome, missing results and the stage to restart from.

    A stage that fails is still recorded, so a failed run restarts at its last recorded stage. A
    run that was killed recorded only finished stages, so it restarts at the first one missing.
    """
    missing_kinds = (when(col(f"{kind}_copies") == 0, kind) for kind in RESULT_FILES)
    run_statuses = archive.runs.select(
        "run_id",
        run_outcome().alias("outcome"),
        array_compact(array(*missing_kinds)).alias("missing_results"),
    )
    stage = get_result_value("stage", "stage")
    stages_by_run = (
        explode_result_rows(parse_results(archive, "stage"))
        .groupBy("run_id")
        .agg(collect_set(when(stage.isin(*STAGES), stage)).alias("named_stages"))
    )
    all_stages = lit(list(STAGES))
    missing_stages = coalesce(array_except(all_stages, "named_stages"), all_stages)
    recorded_stages = array_except(all_stages, missing_stages)
    last_recorded = coalesce(try_element_at(recorded_stages, lit(-1)), lit(STAGES[0]))
    restart_stage = when(col("outcome") == "failed", last_recorded).when(
        col("outcome") == "unrecorded", get(missing_stages, 0)
    )
    return run_statuses.join(stages_by_run, "run_id", "left").select(
        *run_statuses.columns,
        size(recorded_stages).alias("stages_recorded"),
        restart_stage.alias("restart_stage"),
    )


def extract_failure_reasons(archive: Archive) -> DataFrame:
    """Extract the error count, last error and last log line of each failed or unfinished run."""
    chunks = archive.texts.pieces([LOG_FILE], is_csv=False)
    lines = chunks.where(size(split("path", "/")) == 2).select(
        substring_index("path", "/", 1).alias("run_id"),
        "position",
        posexplode_outer(split("content", r"[\r\n]")).alias("number", "raw_line"),
    )
    line = btrim("raw_line", lit(" \t"))
    sort_key = struct("position", "number")
    is_error = col("raw_line").rlike(_ERROR_LINE_PATTERN)
    logs = lines.groupBy("run_id").agg(
        when(count("raw_line") > 0, "ok").otherwise("unreadable").alias("log_status"),
        count_if(is_error).alias("error_lines"),
        max_by(line, when(is_error, sort_key)).alias("reason"),
        max_by(line, when(line != "", sort_key)).alias("last_line"),
    )
    status_cols = run_outcome().alias("outcome"), get_metadata_value("exit_code").alias(
        "exit_code"
    )
    failures = archive.runs.select("run_id", *status_cols).where(
        col("outcome") != "succeeded"
    )
    return failures.join(logs, "run_id", "left").fillna(
        {"log_status": "missing", "error_lines": 0}
    )


def build_leaderboard(archive: Archive, top_n: int = 10) -> DataFrame:
    """Return the top runs per universe size by Sharpe ratio, with their benchmark and accuracy."""

    def get_last_value(
        kind: str, value_col: str, key_col: str, key: Column | str
    ) -> Column:
        matches = (col("result_kind") == kind) & (
            get_result_value(kind, key_col) == key
        )
        return max_by(
            get_result_value(kind, value_col), when(matches, col("row_index"))
        )

    def get_sharpe_ratio(strategy: str) -> Column:
        return get_last_value("backtest", "sharpe_ratio", "strategy", strategy)

    scores = (
        explode_result_rows(
            parse_results(archive.where(isnotnull("ticker_limit")), "backtest", "model")
        )
        .groupBy("run_id", "ticker_limit", "experiment_model")
        .agg(
            get_sharpe_ratio(MODEL_STRATEGY).alias("sharpe_ratio"),
            get_sharpe_ratio(BUY_HOLD_STRATEGY).alias("buy_hold_sharpe"),
            get_last_value("model", "accuracy", "model", col("experiment_model")).alias(
                "accuracy"
            ),
        )
    )
    # Spark also applies the rank limit before the shuffle, so no task gets all runs of a size.
    ranking = Window.partitionBy("ticker_limit").orderBy(desc("sharpe_ratio"), "run_id")
    ranked = scores.dropna(subset="sharpe_ratio").withColumn(
        "place", row_number().over(ranking)
    )
    return ranked.where(col("place") <= top_n).select(
        "ticker_limit", "place", *scores.drop("ticker_limit").columns
    )


def stage_slowdowns(stages: DataFrame) -> DataFrame:
    """Compare runtimes per commit and stage to the median for the same model and universe size."""
    group_keys = ["stage", "model", "ticker_limit"]
    timings = stages.select(*group_keys, "git_commit", "runtime_seconds").dropna()
    medians = exact_medians(timings, group_keys, "runtime_seconds").select(
        *group_keys, "median"
    )
    # Materialize the medians so Spark knows their size and broadcasts them only if they are small.
    baselines = materialize(medians.where(col("median") > 0), "usual-times")
    ratio = try_divide("runtime_seconds", "median")
    ratios = timings.join(baselines, group_keys).withColumn("ratio", ratio)
    return exact_medians(ratios, ["git_commit", "stage"], "ratio").withColumnsRenamed(
        {"median": "median_ratio", "maximum": "worst_ratio"}
    )
