"""Hadoop FileSystem helpers for small-file I/O, listings and existence checks."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the names of a folder's direct children, excluding those Spark treats as hidden."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name for name in names if not name.startswith(("_", "."))]


def has_glob_match(spark: SparkSession, folder: str, pattern: str) -> bool:
    """Return whether any direct child of ``folder`` matches the glob ``pattern``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return bool(fs.globStatus(hadoop_path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def require_path(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``FileNotFoundError`` if ``path`` is missing; ``description`` names the expected data."""
    if not exists(spark, path):
        raise FileNotFoundError(f"No {description} at {path}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, text: str, overwrite: bool = True
) -> None:
    """Write a small file. Runs no Spark job, so it works even when executors are failing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, overwrite)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def move_files(spark: SparkSession, names: list[str], source: str, target: str) -> None:
    """Move the named files between two folders on the same file system."""
    fs, _ = _resolve_hadoop_path(spark, source)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for name in names:
        if not fs.rename(path_cls(source, name), path_cls(target, name)):
            raise OSError(f"Could not move {name} from {source} to {target}")


def delete_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a folder. Intended only for folders the caller has just written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)
