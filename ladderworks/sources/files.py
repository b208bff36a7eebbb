"""Small-file utilities for any Spark-supported file system, built on the Hadoop FileSystem API."""

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Player ids are random strings, which Zstandard compresses and Spark's default codec, Snappy, does not.
# JSON output preserves nulls and full timestamp precision, so values round-trip unchanged.
FORMAT_OPTIONS = {
    "parquet": {"compression": "zstd"},
    "json": {
        "ignoreNullFields": "false",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
        "timeZone": "UTC",
    },
}


@dataclass(frozen=True)
class Size:
    """Storage usage as a file count and total bytes."""

    files: int = 0
    bytes: int = 0

    def __add__(self, other: "Size") -> "Size":
        return Size(self.files + other.files, self.bytes + other.bytes)


@dataclass(frozen=True)
class OwnPath:
    """A file or folder owned by this run, as returned by :func:`new_folder_path` and :func:`create_text`.

    Only owned paths can be deleted, so a path taken from an argument, config or stored metadata is never at risk.
    """

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def children(self, pattern: str) -> list["OwnPath"]:
        """List the entries in this folder that match a glob pattern."""
        return [
            OwnPath(self.spark, f"{self.path}/{name}")
            for name in names(self.spark, f"{self.path}/{pattern}")
        ]

    def remove(self) -> Size:
        """Recursively delete the path if it exists, and return the storage freed."""
        fs, hadoop_path = _get_fs_and_path(self.spark, self.path)
        if not fs.exists(hadoop_path):
            return Size()
        summary = fs.getContentSummary(hadoop_path)
        if not fs.delete(hadoop_path, True):
            raise OSError(f"{self.path} could not be removed")
        return Size(summary.getFileCount(), summary.getLength())


def new_folder_path(spark: SparkSession, parent: str, prefix: str = "") -> OwnPath:
    """Return a unique folder path under ``parent`` without creating it."""
    return OwnPath(spark, f"{parent}/{prefix}{uuid.uuid4().hex}")


def _get_fs_and_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_file_count_and_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under a path and their total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def get_max_file_name(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically greatest file name that matches a glob pattern, or None if nothing matches."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    return statuses[len(statuses) - 1].getPath().getName() if statuses else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> OwnPath:
    """Create a text file atomically. Raises ``FileExistsError`` if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    suffix = f".{uuid.uuid4().hex}.draft"
    temp_path = hadoop_path.suffix(suffix)
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        OwnPath(spark, path + suffix).remove()
        raise FileExistsError(f"{path} was written by someone else in the meantime")
    return OwnPath(spark, path)
