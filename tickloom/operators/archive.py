"""The experiment archive: its runs, their metadata and their authoritative result files.

``index_runs`` reduces the archive's files to one row per run in a single aggregation. Each task
keeps only the highest-priority file per result kind, so aggregation state stays small regardless
of file count, and all other run attributes can be derived from that row without a join.
"""

from dataclasses import dataclass, replace
from itertools import chain, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    inline,
    instr,
    lit,
    max_by,
    min_by,
    posexplode,
    regexp_extract,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tickloom.functions.text import empty_to_null, parse_integer, strip, stripped_lines
from tickloom.settings import BASELINE, LOGISTIC_REGRESSION, RANDOM_FOREST
from tickloom.sources.text_files import TextFiles

# File, folder and stage names defined by the archive layout.
METADATA_FILE = "metadata.txt"
LOG_FILE = "run.log"
RESULT_FILES = {
    "model": "model_metrics.csv",
    "backtest": "backtest_metrics.csv",
    "benchmark": "benchmark_results.csv",
    "stage": "stage_times.csv",
}
RESULT_FOLDERS = ("", "results/", "data/results/")
PLOTS_FOLDER = "summary_plots"
STAGES = ("download", "feature_engineering", "train", "backtest", "benchmark")
TOTAL_STAGE = "total_pipeline"

LINEAGE_COLUMNS = (
    "run_id",
    "ticker_limit",
    "experiment_model",
    "experiment_timestamp",
    "hostname",
    "git_commit",
)

_TIMESTAMPED_NAME_PATTERN = (
    r"\A\d{4}-\d\d-\d\d_\d{4}(\d\d)?_limit_\d+_[A-Za-z0-9._-]+\z"
)
_TICKER_LIMIT_PATTERN = r"(?:\A|_)limit_(\d+)(?:_|\z)"
_MODEL_NAMES = (LOGISTIC_REGRESSION, RANDOM_FOREST, BASELINE)


@dataclass(frozen=True)
class Archive:
    """An archive's files and the ``index_runs`` rows for the selected runs."""

    texts: TextFiles
    runs: DataFrame

    def where(self, condition: Column) -> "Archive":
        return replace(self, runs=self.runs.where(condition))


def _filter_run_files(files: DataFrame) -> DataFrame:
    path = col("path")
    with_path_parts = files.where(path.contains("/")).withColumns(
        {
            "run_id": substring_index(path, "/", 1),
            "inner_path": substr(path, instr(path, "/") + 1),
            "file_name": substring_index(path, "/", -1),
        }
    )
    return with_path_parts.where(col("run_id") != PLOTS_FOLDER)


def _parse_metadata_entries(content: Column) -> Column:
    def is_assignment(line: Column) -> Column:
        return line.contains("=") & ~line.startswith("- ") & ~line.endswith(":")

    def parse_entry(line: Column) -> Column:
        key = substring_index(line, "=", 1)
        value = substr(line, instr(line, "=") + 1)
        return struct(strip(key).alias("key"), strip(value).alias("value"))

    return transform(F.filter(stripped_lines(content), is_assignment), parse_entry)


def get_metadata_value(key: str) -> Column:
    """Return the last value for ``key`` in an indexed run's metadata, or null if absent."""
    matches = F.filter("metadata", lambda entry: entry["key"] == key)
    return try_element_at(matches, lit(-1))["value"]


def run_metadata(files: DataFrame) -> DataFrame:
    """Return one row per run and metadata key, keeping the last value of duplicate keys."""
    return (
        _filter_run_files(files)
        .where(col("inner_path") == METADATA_FILE)
        .select(
            "run_id",
            posexplode(_parse_metadata_entries(col("content"))).alias("line", "entry"),
        )
        .groupBy("run_id", col("entry.key").alias("key"))
        .agg(max_by("entry.value", "line").alias("value"))
    )


def _preferred_file_aggregates(kind: str, name: str) -> list[Column]:
    """Build aggregates over a run's files called ``name``: count, preferred path and content."""
    preference = when(col("file_name") == name, col("preference"))
    return [
        count(preference).alias(f"{kind}_copies"),
        min_by("path", preference).alias(f"{kind}_path"),
        min_by("content", preference).alias(f"{kind}_content"),
    ]


def _aggregate_run_folders(files: DataFrame) -> DataFrame:
    """Return one row per top-level folder with its metadata and preferred result files."""
    is_metadata = col("inner_path") == METADATA_FILE
    is_result = col("file_name").isin(*RESULT_FILES.values())
    standard_folder_ranks = (
        when(col("inner_path") == concat(lit(folder), "file_name"), rank)
        for rank, folder in enumerate(RESULT_FOLDERS)
    )
    # Standard folders take precedence; copies elsewhere are ordered by path segment.
    folder_rank = coalesce(*standard_folder_ranks, lit(len(RESULT_FOLDERS)))
    preference = struct(folder_rank, split("inner_path", "/"))
    # Logs can be very large, so drop their content before any sort.
    required_content = when(is_metadata | is_result, col("content"))
    return (
        _filter_run_files(files)
        .withColumns({"preference": preference, "content": required_content})
        .groupBy("run_id")
        .agg(
            count("*").alias("file_count"),
            bool_or(is_metadata).alias("has_metadata"),
            bool_or(is_result).alias("has_results"),
            F.max(when(is_metadata, _parse_metadata_entries(col("content")))).alias(
                "metadata"
            ),
            *chain.from_iterable(
                starmap(_preferred_file_aggregates, RESULT_FILES.items())
            ),
        )
    )


def index_runs(files: DataFrame, only_timestamped: bool = False) -> DataFrame:
    """Build an index with one row per run.

    Each row has ``LINEAGE_COLUMNS``, ``metadata``, and the file and copy count per result kind.
    """
    run_id = col("run_id")
    limit_candidates = (
        get_metadata_value("ticker_limit"),
        get_metadata_value("limit"),
        regexp_extract(run_id, _TICKER_LIMIT_PATTERN, 1),
    )
    inferred_models = (when(run_id.contains(model), model) for model in _MODEL_NAMES)
    folders = _aggregate_run_folders(files).where(
        col("has_metadata") | col("has_results")
    )
    runs = folders.withColumns(
        {
            "is_timestamped": run_id.rlike(_TIMESTAMPED_NAME_PATTERN),
            "ticker_limit": coalesce(*map(parse_integer, limit_candidates)),
            "experiment_model": coalesce(
                empty_to_null(get_metadata_value("model")), *inferred_models
            ),
            "experiment_timestamp": get_metadata_value("timestamp"),
            "hostname": get_metadata_value("hostname"),
            "git_commit": get_metadata_value("git_commit"),
        }
    )
    return runs.where("is_timestamped") if only_timestamped else runs


def list_result_files(runs: DataFrame, detail_column: str, *kinds: str) -> DataFrame:
    """Return one row per indexed run and result kind; ``source_file`` is null for missing files.

    ``detail_column`` selects the extra column: the number of ``copies`` or the file's ``content``.
    """
    result_structs = (
        struct(
            lit(kind).alias("result_kind"),
            col(f"{kind}_path").alias("source_file"),
            col(f"{kind}_{detail_column}").alias(detail_column),
        )
        for kind in kinds or RESULT_FILES
    )
    return runs.select(*LINEAGE_COLUMNS, inline(array(*result_structs)))
