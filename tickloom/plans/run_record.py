"""Metadata, stage timings and logs stored in each experiment run's archive directory."""

import csv
import io
import logging
import platform
import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tickloom.operators.archive import (
    LOG_FILE,
    METADATA_FILE,
    RESULT_FILES,
    TOTAL_STAGE,
)
from tickloom.operators.summaries import RESULT_COLUMNS
from tickloom.sources.filesystem import exists, write_text

log = logging.getLogger(__name__)


def _now() -> str:
    return datetime.now(UTC).isoformat(timespec="seconds")


@dataclass
class RunRecord:
    """Run metadata, stage timings and logs, persisted on every change in case the run is killed."""

    spark: SparkSession
    run_id: str
    folder: str
    metadata: dict
    stages: list[dict] = field(default_factory=list)
    log_lines: list[str] = field(default_factory=list)

    @classmethod
    def start(
        cls,
        spark: SparkSession,
        archive: str,
        ticker_limit: int,
        model: str,
        **parameters: object,
    ) -> "RunRecord":
        """Create a run directory named after the start time, never overwriting an existing run."""
        while True:
            started_at = datetime.now(UTC).strftime("%Y-%m-%d_%H%M%S")
            run_id = f"{started_at}_limit_{ticker_limit}_{model}"
            if not exists(spark, f"{archive}/{run_id}"):
                break
            time.sleep(1)
        metadata = {
            "timestamp": started_at,
            "hostname": platform.node(),
            "ticker_limit": ticker_limit,
            "model": model,
            **parameters,
            "python_version": platform.python_version(),
            "spark_version": spark.version,
            "os_information": platform.platform(),
        }
        record = cls(spark, run_id, f"{archive}/{run_id}", metadata)
        record._save_metadata(overwrite=False)
        record._save_stages()
        return record

    @contextmanager
    def stage(self, name: str) -> Iterator[None]:
        """Record the duration of the block, whether or not it succeeds."""
        start_time = time.monotonic()
        self._note("INFO", f"Starting {name}")
        try:
            yield
        finally:
            seconds = int(time.monotonic() - start_time)
            log.info("Run %s: %s took %d s", self.run_id, name, seconds)
            self.stages.append(
                {"stage": name, "runtime_seconds": seconds, "timestamp": _now()}
            )
            self._save_stages()

    @contextmanager
    def whole_run(self) -> Iterator[None]:
        """Record the block's total runtime, completion time, exit code and any error."""
        exit_code = 1
        try:
            with self.stage(TOTAL_STAGE):
                yield
            exit_code = 0
            self._note("INFO", "Completed")
        except BaseException as error:
            error_type = type(error).__name__
            first_line = [*str(error).strip().splitlines(), ""][0]
            # A metadata line ending in a colon would be parsed as a section header.
            self.metadata |= {
                "error_type": error_type,
                "error_message": first_line.rstrip(": "),
            }
            self._note("ERROR", f"{error_type}: {first_line}")
            raise
        finally:
            self.metadata |= {"completed_at": _now(), "exit_code": exit_code}
            self._save_metadata(overwrite=True)

    def _note(self, level: str, message: str) -> None:
        self.log_lines.append(f"{_now()} {level} {message}\n")
        write_text(self.spark, f"{self.folder}/{LOG_FILE}", "".join(self.log_lines))

    def _save_metadata(self, overwrite: bool) -> None:
        text = "".join(f"{key}={value}\n" for key, value in self.metadata.items())
        write_text(self.spark, f"{self.folder}/{METADATA_FILE}", text, overwrite)

    def _save_stages(self) -> None:
        # Object stores do not support appends, so rewrite this small file each time.
        buffer = io.StringIO()
        columns = RESULT_COLUMNS["stage"]
        writer = csv.DictWriter(
            buffer, columns, extrasaction="ignore", lineterminator="\n"
        )
        writer.writeheader()
        writer.writerows(
            {"run_id": self.run_id} | self.metadata | stage for stage in self.stages
        )
        write_text(
            self.spark, f"{self.folder}/{RESULT_FILES['stage']}", buffer.getvalue()
        )
