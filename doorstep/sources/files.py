"""File utilities built on the Hadoop FileSystem API, so they work with any path Spark supports."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import urlsplit

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import regexp_replace
from pyspark.sql.streaming import DataStreamReader

from doorstep.functions.text import percent_decode

# Hidden files that Spark skips and that contain no data: markers, checksums and partial uploads.
_IGNORED_FILE_PATTERN = re.compile(
    r"_SUCCESS|_temporary|_spark_metadata|_names|\.DS_Store|.*\.(crc|tmp|part|swp)"
)


class InputError(Exception):
    """Raised when a job's input is invalid. The message explains how to fix it."""


class MissingInputError(InputError, FileNotFoundError):
    """Raised when an input path is missing or contains no data."""


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, which resolves the same way on every node."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def relative_file_path(spark: SparkSession, base_path: str, uri: Column) -> Column:
    """Return ``uri`` relative to ``base_path``, or the file name if ``base_path`` is that file."""
    depth = urlsplit(qualify_path(spark, base_path)).path.rstrip("/").count(
        "/"
    ) - is_file(spark, base_path)
    return percent_decode(
        regexp_replace(uri, rf"^[^:]*:(//[^/]*)?(/[^/]+){{{depth}}}/", "")
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def matching(spark: SparkSession, directory: str, pattern: str) -> Iterator[str]:
    """Yield the paths in ``directory`` that match a glob pattern, in descending name order.

    Paths are fetched from the JVM lazily, so stopping early is cheap.
    """
    fs, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(directory)}/{pattern}"
    )
    for status in reversed(fs.globStatus(hadoop_path) or ()):
        yield status.getPath().toString()


def require_folder(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist."""
    if not exists(spark, path):
        raise MissingInputError(f"No {description} found: {path} does not exist.")


def require_non_empty_input(spark: SparkSession, path: str, description: str) -> None:
    """Raise ``MissingInputError`` if ``path`` does not exist or is an empty directory."""
    require_folder(spark, path, description)
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.listStatusIterator(hadoop_path).hasNext():
        raise MissingInputError(f"No {description} found: {path} is empty.")


def require_no_hidden_data(spark: SparkSession, directory: str) -> None:
    """Raise ``InputError`` if Spark would skip any data under ``directory`` as a hidden path."""
    parent_glob = ""
    while any(matching(spark, directory, f"{parent_glob}*")):
        for path in matching(spark, directory, f"{parent_glob}[_.]*"):
            if not _IGNORED_FILE_PATTERN.fullmatch(path.rpartition("/")[2]):
                raise InputError(
                    f"Cannot read {path}: rename it so that it starts with no _ or dot."
                )
        parent_glob += "[!_.]*/"


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Create a file stream reader that reads at most ``max_files`` files per micro-batch.

    ``maxFileAge`` is raised because by default Spark ignores new files whose modification time is
    over a week old.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


def create_temp_dir(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a unique directory in ``parent_dir`` that is deleted when the application exits."""
    path = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
