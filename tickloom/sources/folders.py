"""Distributed file listing that includes the files Spark's built-in sources silently skip.

Spark skips empty files and names starting with ``_`` or ``.``. Tasks access them through Arrow's
file systems, which support shared disks, HDFS, S3, Google Cloud Storage and Azure.
"""

import posixpath
import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession

from tickloom.numpy_tasks import register_pickle_by_value
from tickloom.sources.filesystem import is_file, qualify_path, total_bytes
from tickloom.sources.scratch import materialize
from tickloom.sources.tables import create_literal_df

# Markers, metadata, checksums and temporary paths that Spark and Hadoop create when writing output.
_MARKER_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|\.spark-staging-.*|\..*\.crc|.*\._COPYING_",
    re.DOTALL,
)

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_FILE_LISTING_SCHEMA = "path string, size long, modified long"


def resolve_arrow_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(/.*)", path
    ).groups("")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}{quote(uri_path)}"
    )


@dataclass(frozen=True)
class Folder:
    """A listing of each file's ``path`` relative to ``root``, ``size`` and modification time."""

    root: str
    files: DataFrame

    def where(self, condition: Column) -> "Folder":
        return replace(self, files=self.files.where(condition))


def _expand_folders(
    root: str, to_any_depth: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder row, identified by a null size, with the folder's entries."""
    fs, base_path = resolve_arrow_path(root)
    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        pending_folders = batch.filter(batch["size"].is_null())["path"].to_pylist()
        while pending_folders:
            folder, rows = pending_folders.pop(), []
            for entry in fs.get_file_info(
                FileSelector(posixpath.join(base_path, folder))
            ):
                path = posixpath.join(folder, entry.base_name)
                if _MARKER_FILE_PATTERN.fullmatch(entry.base_name):
                    continue
                if entry.type != FileType.Directory:
                    size, modified = entry.size or 0, entry.mtime_ns
                    rows.append({"path": path, "size": size, "modified": modified})
                elif to_any_depth:
                    pending_folders.append(path)
                else:
                    rows.append({"path": path})
            yield pa.RecordBatch.from_pylist(rows, batch.schema)


def list_folder(spark: SparkSession, path: str) -> Folder:
    """List a single file or all files under ``path``, distributing subfolders across tasks."""
    root = qualify_path(spark, path)
    if is_file(spark, path):
        parent, name = posixpath.split(root)
        return Folder(
            parent,
            create_literal_df(
                spark, [(name, total_bytes(spark, path), 0)], _FILE_LISTING_SCHEMA
            ),
        )
    root_entry = create_literal_df(spark, [("", None, None)], _FILE_LISTING_SCHEMA)
    entries = root_entry.mapInArrow(
        partial(_expand_folders, root, False), _FILE_LISTING_SCHEMA
    )
    repartitioned = entries.repartition(spark.sparkContext.defaultParallelism, "path")
    files = repartitioned.mapInArrow(
        partial(_expand_folders, root, True), _FILE_LISTING_SCHEMA
    )
    return Folder(root, materialize(files, "listing"))


register_pickle_by_value(__name__)
