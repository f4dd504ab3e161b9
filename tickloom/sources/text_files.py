"""Collections of text files, stored in a directory or packed into a Parquet table.

A packed collection has one row per file: its relative ``path`` and its ``content`` (null if
unreadable). This avoids listing millions of small files. In a directory, a report that Spark wrote
as a subdirectory of CSV part files is treated as a single file named after that subdirectory.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    regexp_replace,
    sort_array,
    struct,
    substring_index,
    when,
)

from tickloom.schemas import TEXT_FILES_SCHEMA
from tickloom.sources.filesystem import require_path
from tickloom.sources.folders import Folder, list_folder
from tickloom.sources.pieces import read_chunks
from tickloom.sources.tables import is_parquet

_CSV_PART_PATTERN = r"(?<=\.csv)/part-[^/]*\.csv\z"


def _report_path() -> Column:
    return regexp_replace("path", _CSV_PART_PATTERN, "").alias("path")


def _matches_file_name(file_names: Collection[str]) -> Column:
    return substring_index(_report_path(), "/", -1).isin(*file_names)


@dataclass(frozen=True)
class TextFiles:
    """``files`` holds each file's ``path`` and ``content``; ``folder`` is None for packed input."""

    files: DataFrame
    folder: Folder | None = None

    def pieces(self, file_names: Collection[str], is_csv: bool) -> DataFrame:
        """Return the ``content`` of the files matching ``file_names``, split into chunks.

        ``part`` is the chunk's source file, and ``position`` orders the chunks within that file.
        """
        if self.folder is None:
            matched_df = self.files.where(
                substring_index("path", "/", -1).isin(*file_names)
            )
            return matched_df.withColumns({"part": col("path"), "position": lit(0)})
        filtered_folder = self.folder.where(_matches_file_name(file_names))
        chunks_df = read_chunks(filtered_folder, is_csv)
        return chunks_df.select(
            _report_path(), "content", col("path").alias("part"), "position"
        )


def read_text_files(
    spark: SparkSession, path: str, small_file_names: Collection[str], description: str
) -> TextFiles:
    """Load the files at ``path``. For a directory, only ``small_file_names`` are read in full."""
    require_path(spark, path, description)
    if is_parquet(path):
        return TextFiles(spark.read.schema(TEXT_FILES_SCHEMA).parquet(path))
    folder = list_folder(spark, path)
    sorted_chunks = sort_array(collect_list(struct("position", "content")))["content"]
    content = when(count("content") > 0, array_join(sorted_chunks, "")).alias("content")
    small_files_df = (
        read_chunks(folder.where(_matches_file_name(small_file_names)), is_csv=False)
        .groupBy("path")
        .agg(content)
    )
    other_paths_df = (
        folder.files.where(~_matches_file_name(small_file_names))
        .select(_report_path())
        .distinct()
    )
    return TextFiles(
        small_files_df.unionByName(other_paths_df, allowMissingColumns=True), folder
    )
