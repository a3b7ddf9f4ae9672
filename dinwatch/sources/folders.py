"""Path and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Marker file that Spark adds to an output directory once all part files are committed.
_SUCCESS_MARKER = "_SUCCESS"
# Name prefixes of Spark's output files, including checksums and uncommitted temporary data.
_TABLE_FILE_PREFIXES = (
    "part-",
    ".part-",
    _SUCCESS_MARKER,
    f".{_SUCCESS_MARKER}",
    "_temporary",
    "__magic",
)


def join_path(base_path: str, *parts: str) -> str:
    """Join path components onto a base path, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def get_file_system(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at this path."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the ``_SUCCESS`` marker of a completed write."""
    return exists(spark, join_path(directory, _SUCCESS_MARKER))


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string on the driver."""
    fs, hadoop_path = get_file_system(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or directory in bytes."""
    fs, hadoop_path = get_file_system(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = get_file_system(spark, directory)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if overwriting the path would delete anything but table files."""
    for name in list_folder(spark, path):
        if not name.startswith(_TABLE_FILE_PREFIXES):
            raise FileExistsError(
                f"will not replace {path}: {name} is not part of a saved table"
            )


def file_name_from_uri(uri: Column | str) -> Column:
    """Extract the URL-decoded file name from a file URI reported by Spark."""
    encoded_name = F.substring_index(uri, "/", -1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B")))
