"""Job output paths and helpers for reporting skipped inputs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tickloom.operators.archive import RESULT_FILES
from tickloom.sources.tables import overwrite_csv

log = logging.getLogger(__name__)

_MAX_LOGGED_FINDINGS = 5


@dataclass(frozen=True)
class OutputPaths:
    """Standard layout of an output directory, also used for archived runs."""

    root: str

    @property
    def raw_parquet(self) -> str:
        return f"{self.root}/data/raw/prices.parquet"

    @property
    def raw_csv(self) -> str:
        return f"{self.root}/data/raw/prices.csv"

    @property
    def features(self) -> str:
        return f"{self.root}/data/processed/features.parquet"

    @property
    def results(self) -> str:
        return f"{self.root}/data/results"

    @property
    def metrics_log(self) -> str:
        return f"{self.results}/{RESULT_FILES['model']}"

    @property
    def timings(self) -> str:
        return f"{self.results}/{RESULT_FILES['benchmark']}"

    @property
    def settings(self) -> str:
        return f"{self.root}/config/settings.json"

    @property
    def watchlist(self) -> str:
        return f"{self.root}/config/watchlist"

    def predictions(self, model: str) -> str:
        return f"{self.root}/data/predictions/{model}_predictions.parquet"

    def model(self, model: str) -> str:
        return f"{self.root}/models/{model}"


def report_findings(findings: DataFrame, title: str, path: str) -> None:
    """Overwrite the CSV report at ``path`` with all findings and log the first few as a warning."""
    sample_rows = overwrite_csv(findings, path).take(_MAX_LOGGED_FINDINGS)
    if sample_rows:
        preview = "; ".join(", ".join(map(str, row)) for row in sample_rows)
        log.warning("%s, all listed in %s: %s", title, path, preview)


def get_sidecar_path(path: str, suffix: str) -> str:
    """Return the path of a sidecar report or table for the output at ``path``."""
    return f"{path.rstrip('/')}.{suffix}"
