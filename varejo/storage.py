"""Small file-system helpers over Hadoop's FileSystem of the session.

``delete`` is for folders that the calling job made itself in the same run.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Options for writing large tables: ids and keys that lie in order are stored as differences.
PACKED = {"parquet.writer.version": "v2", "compression": "zstd"}


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def delete(spark: SparkSession, path: str) -> None:
    """Remove a folder that this run made, if it is there."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)
