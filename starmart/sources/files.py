"""File-system helpers over the Hadoop FileSystem API of the session.

Paths may be local, HDFS or object-store URIs; the file system is chosen by
the path's scheme, exactly as Spark's own readers and writers do.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class FileEntry:
    path: str
    name: str
    is_dir: bool


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def list_folder(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Entries directly inside ``folder`` (not recursive); empty if it does not exist."""
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [
        FileEntry(str(s.getPath().toString()), str(s.getPath().getName()), bool(s.isDirectory()))
        for s in fs.listStatus(p)
    ]


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def file_size(spark: SparkSession, path: str) -> int:
    """Bytes of one file."""
    p, fs = _fs(spark, path)
    return int(fs.getFileStatus(p).getLen())


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds. Callers pass only folders that they wrote themselves."""
    p, fs = _fs(spark, path)
    fs.delete(p, True)
